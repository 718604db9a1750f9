"""Sources, idempotent sinks and a driver for the streaming jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from duka.operators.durable import freeze

log = logging.getLogger(__name__)


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder``; files are taken oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def batch_sink(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch to ``out/batch_id=N``.

    A batch that is replayed after a failure rewrites its own folder, so the sink holds
    every batch exactly once.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")

    return write


def latest_per_key(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The most recent version of every key in an update-mode changelog.

    The pick is an aggregation (max of a struct led by batch_id) with map-side combine,
    NULL keys forming groups of their own.
    """
    values = [c for c in changelog.columns if c not in keys and c != "batch_id"]
    latest = changelog.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    log.info("streaming query %s finished", query.name)


def start_update_aggregate(
    agg: DataFrame, out: str, checkpoint: str, name: str | None = None
) -> StreamingQuery:
    """Start an update-mode aggregation that appends changed groups to ``out`` per batch."""
    writer = agg.writeStream.outputMode("update").foreachBatch(batch_sink(out)).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(availableNow=True).start()


def prefix_max_in_order(
    df: DataFrame, value: str, order: list[str], block: list[str], start: object = None
) -> DataFrame:
    """Add ``_prev_max``: the largest ``value`` among rows strictly earlier in ``order``.

    ``order`` must be a total order whose leading columns are ``block``.  The running max
    is taken inside each block by a window, the earlier blocks contribute one maximum
    each, and ``start`` (a literal or NULL) stands for everything before ``df``.  No window
    ever spans more than one block of rows.
    """
    w_in = Window.partitionBy(*block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = df.withColumn("_in_prev", F.max(value).over(w_in))
    joined = within.join(_max_of_earlier_blocks(df.groupBy(*block).agg(F.max(value).alias("_bmax")), block), block)
    start_col = F.lit(start) if start is not None else F.lit(None)
    prev = F.greatest(F.col("_in_prev"), F.col("_blk_prev"), start_col.cast(df.schema[value].dataType))
    return joined.withColumn("_prev_max", prev).drop("_in_prev", "_blk_prev")


def _max_of_earlier_blocks(maxima: DataFrame, block: list[str]) -> DataFrame:
    """``block`` and ``_blk_prev``: the largest ``_bmax`` of all blocks before it.

    Blocks are dealt to tasks by ranges of their order.  Each task's maximum is carried to
    the tasks after it: one row per task, however many blocks there are.
    """
    # Written first, because dealing by ranges reads its input twice.
    dealt = freeze(maxima, "block-maxima").repartitionByRange(*block).withColumn("_task", F.spark_partition_id())
    dealt = freeze(dealt, "dealt-maxima")
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = dealt.groupBy("_task").agg(F.max("_bmax").alias("_tmax")).select("_task", F.max("_tmax").over(earlier).alias("_tasks_prev"))
    along = Window.partitionBy("_task").orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("_own_prev", F.max("_bmax").over(along)).join(F.broadcast(tasks), "_task")
    return placed.select(*block, F.greatest("_own_prev", "_tasks_prev").alias("_blk_prev"))
