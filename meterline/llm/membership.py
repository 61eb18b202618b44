"""Drop most rows that a later join would drop, before they are shuffled."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits for each value looked for, and most bits in all: 2^28 take 32 MB, which every task can hold.
BITS_EACH, MOST_BITS = 16, 28
_MAP_BITS = 15  # Spark's bitmaps hold 2^15 bits each


def _looked_up(rows: DataFrame, wanted: DataFrame, column: str, count: int, how: str) -> tuple[DataFrame, Column]:
    """``rows`` with their part of a bitmap of ``wanted``, and whether their bit is set."""
    bits = min(MOST_BITS, max(_MAP_BITS, math.ceil(math.log2(BITS_EACH * max(1, count)))))
    place = F.pmod(F.xxhash64(column), F.lit(1 << bits))
    maps = wanted.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("_map")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    joined = rows.withColumn("_map", F.bitmap_bucket_number(place)).join(F.broadcast(maps), "_map", how)
    return joined, (F.getbit(byte, (at % 8).cast("int")) == 1) & F.col(column).isNotNull()


def mark_likely_members(rows: DataFrame, wanted: DataFrame, column: str, count: int, name: str) -> DataFrame:
    """Add the boolean ``name``: whether ``likely_members`` would keep the row. Equal values get equal marks."""
    joined, member = _looked_up(rows, wanted, column, count, "left")
    return joined.select(*rows.columns, F.coalesce(member, F.lit(False)).alias(name))


def likely_members(rows: DataFrame, wanted: DataFrame, column: str, count: int) -> DataFrame:
    """Rows whose ``column`` probably occurs in ``wanted``, which has some ``count`` different values of it.

    No row that occurs is lost; of the others about one in 16 stays, and more
    where there are over 2^24 values, so a join has to follow. Each value sets
    one bit of a bitmap by its hash, and the bitmap, whose size is bounded, is
    sent to all tasks instead of the rows to one place. Nulls go.
    """
    joined, member = _looked_up(rows, wanted, column, count, "inner")
    return joined.where(member).select(*rows.columns)
