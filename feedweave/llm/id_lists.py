"""Pick documents by long lists of ids without moving every text.

A join with a list too long to broadcast shuffles all texts.  So a bit filter of the list goes to
every task first: documents that miss it are surely not in the list, and only the others, few of
them by chance, take part in the join.  The filter has a limited size whatever the list's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that Spark's bitmap functions keep in a row, bits per id, and most rows (16 MB).
ROW_BITS, BITS_PER_ID, MOST_ROWS = 32_768, 16, 4096


def _filter(ids: DataFrame) -> tuple[DataFrame, Column]:
    """A bit filter of ``ids``, and the condition under which a document's ``doc_id`` hits it."""
    rows = min(ids.count() * BITS_PER_ID // ROW_BITS + 1, MOST_ROWS)
    # Ids of any integer type have the same place; the bitmap functions count from 1.
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(rows * ROW_BITS)) + 1
    row, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bits = (
        ids.select(row.alias("_row"), bit.alias("_bit"))
        .repartition("_row")
        .groupBy("_row")
        .agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    )
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.broadcast(bits), (row == F.col("_row")) & (F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1)


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``ids``, a stored table."""
    hits = docs.join(*_filter(ids), "left_semi")
    return hits.join(ids, "doc_id", "left_semi").select(docs.columns)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is not in ``ids``, a stored table; those without an id are among them."""
    bits = _filter(ids)
    hits, misses = docs.join(*bits, "left_semi"), docs.join(*bits, "left_anti")
    return misses.unionByName(hits.join(ids, "doc_id", "left_anti").select(docs.columns))
