"""Global positions and equal-size buckets without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task.  Here the rows
are range-partitioned and sorted within partitions instead; each partition counts its
rows, the per-partition counts (one row per partition, a proven small size) are turned
into offsets and broadcast, and a row's position is its partition's offset plus its
position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duka.operators.durable import freeze

_LOCAL_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) for the positions to be
    reproducible.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    tagged = freeze(
        tagged.withColumn("_part", F.shiftright("_mono", _LOCAL_BITS)).withColumn(
            "_local", F.col("_mono").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
        )
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_mono", "_part", "_local", "_offset")
    )


def equal_buckets(position: Column, total: Column, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 1-based position, sizes differing by at most one, larger first.

    This is SQL NTILE computed from a position and the row total.
    """
    q = F.floor(total / F.lit(buckets)).cast("bigint")
    r = (total % F.lit(buckets)).cast("bigint")
    big = r * (q + 1)
    return (
        F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((position - big - 1) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )
