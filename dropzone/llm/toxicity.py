"""Score texts for toxicity with two smoothed character-sequence models, one per class.

Both models are Kneser-Ney models of byte sequences: what follows four bytes of
lower-case text.  Counts of the toxic and the ordinary labelled texts are kept
apart, but both back off to one shared distribution, which counts in how many
different contexts a sequence occurs in any text of the corpus, labelled or not.
A rare spelling thus weighs only as much as its class really favours it, and
unseen words are judged by their parts.

A text's score rests on the difference of both log-likelihoods per character:
over the whole text, and over its most toxic stretch of a few words, as an
insult in a long text would else be averaged away.  A logistic regression on
labelled texts that the models haven't seen turns the two figures into a
probability.

The models are held as one table with the difference for every hashed sequence of
a labelled text.  It has room for several times as many sequences as there are,
and its size is bounded by the number of labelled texts that are learnt from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropzone.llm.textflow import flat_bytes, mix, text_slices
from dropzone.plans.output import new_run_dir, write_table

ORDER = 5  # bytes of a sequence: four of context and the one that follows
DISCOUNT = 0.75
PRIOR = 3.0  # observations that the shared distribution counts for in every context
STRETCH = 12  # characters of the most toxic stretch
LEAST_SLOTS = 1 << 22
ROOM = 8  # slots for each sequence
FOLDS = 5
HELD_OUT, CALIBRATION = 0, 4
MOST_LABELS = 200_000  # labelled rows that are learnt from, chosen by a hash of their id where there are more
MERGE_AT = 400_000  # rows that a task holds before it merges them; merging takes about a hundred bytes for each

_SPACE = 32
_LETTERS = np.full(256, _SPACE, dtype=np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code of the last ``ORDER`` bytes at every byte of the lower-case letters of the texts, and their bounds by text."""
    data, offsets = flat_bytes(pc.utf8_lower(texts))
    letters = _LETTERS[data]
    kept = np.ones(len(letters), dtype=bool)
    kept[1:] = (letters[1:] != _SPACE) | (letters[:-1] != _SPACE)
    bounds = np.concatenate([[0], np.cumsum(kept)])[offsets]
    letters = letters[kept].astype(np.uint64)
    codes = letters.copy()
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    for back in range(1, ORDER):
        before = np.concatenate([np.full(back, _SPACE, dtype=np.uint64), letters])[: len(letters)]
        for k in range(back):  # texts don't see each other
            at = starts + k
            before[at[at < len(letters)]] = _SPACE
        codes |= before << np.uint64(8 * back)
    return codes, bounds


def _slots(codes: np.ndarray, slots: int) -> np.ndarray:
    return (mix(codes) % np.uint64(slots)).astype(np.int64)


def _merged(found: list[np.ndarray]) -> np.ndarray:
    """Rows of code, toxic and ordinary counts, with each code once."""
    table = np.concatenate(found, axis=1)
    codes, at = np.unique(table[0], return_inverse=True)
    return np.stack([codes, *(np.bincount(at, table[k], len(codes)).astype(np.int64) for k in (1, 2))])


def count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the sequences of batches of ``text`` and ``label``; a code may come several times, as memory stays bounded."""
    names = ["code", "toxic", "ordinary"]
    found = [np.zeros((3, 0), dtype=np.int64)]
    for batch in batches:
        for part in text_slices(batch, "text"):
            codes, bounds = sequences(part.column("text"))
            label = np.repeat(pc.fill_null(part.column("label"), -1).to_numpy(zero_copy_only=False), np.diff(bounds))
            found.append(_merged([np.stack([codes.astype(np.int64), label == 1, label == 0])]))
            if sum(f.shape[1] for f in found) > MERGE_AT:
                found = [_merged(found)]
                if found[0].shape[1] > MERGE_AT // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.pop()], names=names)
                    found.append(np.zeros((3, 0), dtype=np.int64))
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in _merged(found)], names=names)


def sequence_counts(docs: DataFrame) -> DataFrame:
    """How often each sequence (``code``) occurs in the toxic (``label`` 1) and ordinary (0) texts of ``docs(text, label)``.

    Sequences of other texts (``label`` null) are listed too.
    """
    counted = docs.select(F.col("text").cast("string"), F.col("label").cast("int")).mapInArrow(count_sequences, "code long, toxic long, ordinary long")
    return counted.groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def likelihood_differences(counts: DataFrame) -> DataFrame:
    """For every sequence of a labelled text, the toxic minus the ordinary log-likelihood of its last byte."""
    context = F.shiftright("code", 8)
    shorter = F.col("code").bitwiseAND((1 << 8 * (ORDER - 1)) - 1)
    by_context = counts.groupBy(context.alias("context")).agg(
        *(F.sum(c).alias(f"{c}_total") for c in ("toxic", "ordinary")),
        *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("toxic", "ordinary")),
    )
    spread = counts.groupBy(shorter.alias("shorter")).agg(F.count("*").alias("contexts"))
    all_spread = spread.groupBy(F.shiftright("shorter", 8).alias("shorter_context")).agg(F.sum("contexts").alias("all_contexts"))
    shared = F.col("contexts") / F.col("all_contexts")

    def likelihood(c: str) -> Column:
        seen = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0))
        return (seen + (DISCOUNT * F.col(f"{c}_kinds") + PRIOR) * shared) / (F.col(f"{c}_total") + PRIOR)

    spread = spread.join(all_spread, F.shiftright("shorter", 8) == F.col("shorter_context"))
    labelled = counts.where("toxic + ordinary > 0")
    joined = labelled.join(by_context, context == F.col("context")).join(spread, shorter == F.col("shorter"))
    return joined.select("code", F.log(likelihood("toxic") / likelihood("ordinary")).alias("difference"), (F.col("toxic") + F.col("ordinary")).alias("n"))


def _table(differences: DataFrame) -> np.ndarray:
    """The differences by slot; sequences that share a slot count by how often they occur."""
    slots = max(LEAST_SLOTS, 1 << (ROOM * differences.count() - 1).bit_length())

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            slot = _slots(b.column("code").to_numpy().astype(np.uint64), slots)
            yield pa.RecordBatch.from_arrays([pa.array(slot), b.column("difference"), b.column("n")], names=["slot", "difference", "n"])

    by_slot = differences.mapInArrow(hashed, "slot long, difference double, n long").groupBy("slot")
    rows = by_slot.agg((F.sum(F.col("difference") * F.col("n")) / F.sum("n")).cast("float").alias("difference")).toArrow()
    table = np.zeros(slots, dtype=np.float32)
    table[rows.column("slot").to_numpy()] = rows.column("difference").to_numpy()
    return table


def _evidence(docs: DataFrame, table: np.ndarray):
    """A function of a text column: mean difference per character, and that of the most toxic stretch."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def measure(texts: pa.Array) -> pa.Array:
        parts = []
        for part in text_slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
            codes, bounds = sequences(part.column("text"))
            sums = np.concatenate([[0.0], np.cumsum(shared.value[_slots(codes, len(shared.value))], dtype=np.float64)])
            lengths = np.diff(bounds)
            mean = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(lengths, 1)
            peak = np.zeros(len(lengths))
            if len(codes):
                ends = np.minimum(np.arange(len(codes)) + STRETCH, np.repeat(bounds[1:], lengths))
                peak[lengths > 0] = np.maximum.reduceat((sums[ends] - sums[:-1]) / STRETCH, bounds[:-1][lengths > 0])
            parts.append(pa.StructArray.from_arrays([pa.array(mean), pa.array(peak)], names=["mean", "peak"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("mean", pa.float64()), ("peak", pa.float64())]))

    return F.arrow_udf(measure, "mean double, peak double")


def fold(doc_id: str = "doc_id") -> Column:
    """The document's fold of labelled rows, from its id alone."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), F.lit(FOLDS))


def known_labels(labels: DataFrame) -> DataFrame:
    """``id``, ``label`` and ``calibration`` of the labelled rows to learn from, ``MOST_LABELS`` or so at most."""
    known = labels.where(F.col("toxic").isin(0, 1)).where(fold() != HELD_OUT)
    known = known.groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").alias("label"), F.max(fold() == CALIBRATION).alias("calibration"))
    share = min(1.0, MOST_LABELS / max(known.count(), 1))
    return known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)


def toxicity(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """Learn from the labelled rows of ``docs`` outside the held-out fold; returns a function of a text column giving its score.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic``
    (0 or 1; others are ignored, and 1 wins where a document has both).  The
    score lies between 0 and 1 and depends on the text only.  Null and empty
    texts are scored as texts without evidence.  Without labelled rows of both
    classes nothing can be learnt, and every score is 0.  Repeated documents
    count as often as they occur.
    """
    folder = new_run_dir(docs.sparkSession, "toxicity")
    known = F.broadcast(write_table(known_labels(labels), f"{folder}/labels"))
    labelled = docs.select("doc_id", "text").join(known, F.col("doc_id") == F.col("id"))
    classes = labelled.groupBy("calibration", "label").count().collect()
    if len(classes) < 4:
        return lambda text: F.lit(0.0)
    learning = docs.select("doc_id", "text").join(known.where("not calibration"), F.col("doc_id") == F.col("id"), "left")
    counts = write_table(sequence_counts(learning), f"{folder}/counts")
    evidence = _evidence(docs, _table(write_table(likelihood_differences(counts), f"{folder}/differences")))
    sizes = {r["label"]: r["count"] for r in classes if r["calibration"]}
    # Toxic texts are rare: they weigh more, but not so much that many ordinary ones are accused.
    weight = F.when(F.col("label") == 1, (sizes[0] / sizes[1]) ** 0.5).otherwise(1.0)
    measured = labelled.where("calibration").select("label", evidence(F.col("text")).alias("e")).select("label", "e.*", weight.alias("weight"))
    features = VectorAssembler(inputCols=["mean", "peak"], outputCol="features").transform(write_table(measured, f"{folder}/calibration"))
    fitted = LogisticRegression(labelCol="label", weightCol="weight", regParam=0.001).fit(features)
    (of_mean, of_peak), constant = fitted.coefficients.toArray().tolist(), fitted.intercept

    def score(text: Column) -> Column:
        e = evidence(text)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-(e["mean"] * of_mean + e["peak"] * of_peak + constant)))

    return score
