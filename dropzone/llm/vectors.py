"""Find all pairs of vectors with a cosine of 0.9 or more.

Vectors are turned to unit length and onto their principal axes, which changes no
cosine but puts most of their length into the leading dimensions.  Blocks of
vectors are compared pair by pair.  The products of the leading dimensions are
summed first.  What the other dimensions can add is at most the product of the
lengths that two vectors have left there, so a pair is dropped as soon as even
that can't reach the threshold.  The few remaining pairs are computed from the
original vectors in double precision.

Equal vectors are compared once.  Links are counted where they are found, so a
dense group adds one row per vector and block, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.llm.links import FOUND, found_links, linked_nodes
from dropzone.plans.output import new_run_dir, write_table

THRESHOLD = 0.9
BLOCK = 4096
STEP = 16  # dimensions added at a time
SAMPLE = 4096  # vectors that the principal axes are taken from; they only order the dimensions
SLACK = 1e-4  # more than single precision can lose

BLOCKS = "dims int, block long, blocks long, ids binary, copies binary, vectors binary"


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthogonal axes as columns, the longest first."""
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, within: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose cosine reaches the threshold; ``within`` one block, each pair once."""
    lengths = [np.linalg.norm(x, axis=1) for x in (a, b)]
    turned = [((x / n[:, None]) @ axes).astype(np.float32) for x, n in zip((a, b), lengths, strict=True)]
    # What is left of each vector's length from every step on.
    rest = [np.sqrt(np.maximum(1 - np.cumsum(t.astype(np.float64) ** 2, axis=1), 0)).astype(np.float32)[:, STEP - 1 :: STEP] for t in turned]
    lefts, rights = [], []
    for start in range(0, len(a), 256):
        rows = slice(start, start + 256)
        sums = turned[0][rows, :STEP] @ turned[1][:, :STEP].T
        bound = np.outer(rest[0][rows, 0], rest[1][:, 0]) if rest[0].shape[1] else 0
        left, right = np.nonzero(sums + bound >= THRESHOLD - SLACK)
        sums, left = sums[left, right], left + start
        if within:
            sums, left, right = sums[once := left < right], left[once], right[once]
        for chunk in range(0, len(left), 200_000):
            i, j, s = (x[chunk : chunk + 200_000] for x in (left, right, sums))
            for k in range(1, -(-a.shape[1] // STEP)):
                part = slice(k * STEP, (k + 1) * STEP)
                s = s + np.einsum("ij,ij->i", turned[0][i, part], turned[1][j, part])
                more = rest[0][i, k] * rest[1][j, k] if k < rest[0].shape[1] else 0
                i, j, s = i[open_ := s + more >= THRESHOLD - SLACK], j[open_], s[open_]
            exact = np.einsum("ij,ij->i", a[i], b[j]) / (lengths[0][i] * lengths[1][j]) >= THRESHOLD
            lefts.append(i[exact])
            rights.append(j[exact])
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *lefts]), np.concatenate([none, *rights])


def _packed(rows: pa.Table) -> pa.Table:
    """One row that holds a block of vectors."""
    rows = rows.sort_by("node")
    first = {c: rows.column(c)[0].as_py() for c in ("dims", "block", "blocks")}
    vectors = rows.column("vector").combine_chunks().flatten().to_numpy()
    data = {"ids": rows.column("node").to_numpy(), "copies": rows.column("copies").to_numpy(), "vectors": vectors}
    types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    values = [*first.values(), *(v.tobytes() for v in data.values())]
    return pa.Table.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names=[*first, *data])


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """Per row of ``embeddings(vec_id, embedding)``: ``vec_id``, ``n_links`` and ``component_id``.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable over links.  Vectors that are null, empty or zero or
    hold null or non-finite components link with nothing, nor do vectors of
    different length with each other.  Repeated rows are copies of each other.
    Other columns are ignored.
    """
    spark = embeddings.sparkSession
    folder = new_run_dir(spark, "vectors")
    rows = embeddings.selectExpr("cast(vec_id as long) as vec_id", "cast(embedding as array<double>) as vector")
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    sets = rows.where("vector is not null and vec_id is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    sets = write_table(sets.withColumn("dims", F.size("vector")), f"{folder}/sets")
    sizes = sets.groupBy("dims").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = sets.join(sizes, "dims").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    blocks = write_table(dealt.groupBy("dims", "block").applyInArrow(_packed, BLOCKS), f"{folder}/blocks")

    sample = sets.orderBy(F.xxhash64("node")).limit(SAMPLE).select("dims", "vector").toArrow()
    axes = {}
    for dims in set(sample.column("dims").to_pylist()):
        chosen = sample.filter(np.array(sample.column("dims")) == dims).column("vector").combine_chunks().flatten().to_numpy().reshape(-1, dims)
        axes[dims] = principal_axes(chosen / np.linalg.norm(chosen, axis=1)[:, None])
    shared = spark.sparkContext.broadcast(axes)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                row = {c: batch.column(c)[pair].as_py() for c in batch.schema.names}
                within, dims = row["block"] == row["other"], row["dims"]
                ids, copies = ([np.frombuffer(row[c + s], dtype=np.int64) for s in ("", "_2")] for c in ("ids", "copies"))
                a, b = (np.frombuffer(row["vectors" + s]).reshape(-1, dims) for s in ("", "_2"))
                left, right = close_pairs(a, b, shared.value.get(dims, np.eye(dims)), within)
                if within:
                    yield found_links(ids[0], copies[0], left, right)
                else:
                    order = np.argsort(np.concatenate(ids))
                    place = np.argsort(order)
                    yield found_links(np.concatenate(ids)[order], np.concatenate(copies)[order], place[left], place[right + len(a)])

    pairs = blocks.select("dims", "block", F.explode(F.expr("sequence(block, blocks - 1)")).alias("other"))
    second = blocks.select("dims", F.col("block").alias("other"), *(F.col(c).alias(f"{c}_2") for c in ("ids", "copies", "vectors")))
    found = linked_nodes(pairs.join(blocks.drop("blocks"), ["dims", "block"]).join(second, ["dims", "other"]).mapInArrow(compare, FOUND))
    classes = sets.select(F.col("vector").alias("same"), "node", "copies").join(found, "node", "left")
    return rows.join(classes, F.col("vector") == F.col("same"), "left").select(
        "vec_id",
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "node", "vec_id").alias("component_id"),
    )
