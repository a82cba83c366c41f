"""Rows whose key occurs more than once, found without moving whole rows.

Removing repeats shuffles every row by its key, although few keys repeat in most tables.
Here only a short digest of each key is shuffled. The digests seen more than once are
marked in bitmaps, which every task receives, and the rows they mark are the only ones
that still have to meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in one bitmap of ``bitmap_construct_agg``, as a power of two.
BITMAP_POWER = 15

#: Most bitmaps, as a power of two (64 MB). A longer table marks more rows by chance.
MOST_BITMAPS_POWER = 14


def _marked(bitmap: Column, bit: Column) -> Column:
    """Whether a bit of a bitmap is set."""
    byte = F.conv(F.hex(F.substring(bitmap, F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, bit.bitwiseAND(F.lit(7))) == 1


def split_repeats(table: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """``table`` in two parts: rows whose key no other row has, and all others.

    NULLs count as equal. Rows with equal keys are always in the second part, with a few
    single ones that are there by chance, so that part still needs an exact comparison.
    The table is read several times and should be a stored one.
    """
    # At least two bits for each row; 40 bits of a hash rarely agree by chance and travel in five bytes.
    power = min(max(table.count().bit_length() + 1 - BITMAP_POWER, 0), MOST_BITMAPS_POWER)
    digest = F.shiftrightunsigned(F.xxhash64(*keys), 24)
    number = F.col("__digest").bitwiseAND(F.lit((1 << power) - 1))
    bit = F.shiftright(F.col("__digest"), power).bitwiseAND(F.lit((1 << BITMAP_POWER) - 1))

    repeated = table.select(digest.alias("__digest")).groupBy("__digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    bitmaps = (
        repeated.select(number.alias("__number"), bit.alias("__bit"))
        .repartition("__number")
        .groupBy("__number")
        .agg(F.bitmap_construct_agg("__bit").alias("__bitmap"))
    )
    rows = table.withColumn("__digest", digest).withColumn("__number", number).join(F.broadcast(bitmaps), "__number", "left")
    marked = F.coalesce(_marked(F.col("__bitmap"), bit.cast("int")), F.lit(False))
    return rows.filter(~marked).select(*table.columns), rows.filter(marked).select(*table.columns)
