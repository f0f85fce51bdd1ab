"""A filter of fixed size that tells a few rows from the rest before a join moves them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter, 16 MB at most.
FILTER_BITS = 1 << 27


def probably_in(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``listed``: true for every row whose ``columns`` occur in ``keys``, and for few others.

    The rows stay where they are. Keys are compared by a hash of their text, so
    whole numbers of different width match. The more keys there are, the more
    other rows pass; a join on the rows listed still has to compare the keys.
    """
    place = F.pmod(F.xxhash64(*(F.col(c).cast("string") for c in columns)), F.lit(FILTER_BITS)) + 1
    bitmaps = (
        keys.select(F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("_bit"))
        .groupBy("_bucket")
        .agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    )
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return (
        rows.withColumn("_bucket", F.bitmap_bucket_number(place))
        .join(F.broadcast(bitmaps), "_bucket", "left")
        .withColumn("listed", F.coalesce(is_set, F.lit(False)))
        .drop("_bucket", "_bits")
    )
