"""Tell rows apart by a small bitmap of ids, so that only few of them need a shuffle.

A large table of texts has to meet a list of ids that is short beside it, but too
long to broadcast.  The ids set bits in a bitmap of bounded size.  Rows whose bit
is not set are surely not on the list and stay where they are; the others are few
and are joined exactly.  On a list that outgrows the bitmap, more rows are joined,
with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 27
_CHUNK = 1 << 15  # bits that one aggregated bitmap holds


def with_mark(rows: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """``rows`` with the column ``marked``, true wherever ``key`` is in the same column of ``listed`` or null, and for a few others."""
    bits = _CHUNK
    wanted = 16 * listed.count()
    while bits < min(wanted, MOST_BITS):
        bits *= 2
    slot = F.pmod(F.xxhash64(key), F.lit(bits))
    chunk, place = F.floor(slot / _CHUNK), slot % _CHUNK
    bitmaps = listed.select(chunk.alias("_chunk"), place.alias("_place")).groupBy("_chunk").agg(F.bitmap_construct_agg("_place").alias("_bitmap"))
    # No larger than MOST_BITS in all.
    found = rows.withColumn("_chunk", chunk).join(F.broadcast(bitmaps), "_chunk", "left")
    byte = F.conv(F.hex(F.substring("_bitmap", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.col(key).isNull() | F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return found.withColumn("marked", marked).select(*rows.columns, "marked")
