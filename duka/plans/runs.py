"""How loads went over time, from the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duka.sources.tables import read_table


def load_history(runs: DataFrame, batches: DataFrame) -> DataFrame:
    """Per load run: when it ran, and the rows offered, inserted and quarantined by its batches.

    A run that only one of the two logs knows is listed too.  Counts that a batch never
    logged add nothing, and a run without batches has zeros.
    """
    counts = ("offered", "inserted", "quarantined")
    sums = batches.groupBy("run_id").agg(*[F.sum(c).alias(c) for c in counts])
    both = runs.select("run_id", "started_at", "finished_at").join(sums, "run_id", "full")
    return both.select("run_id", "started_at", "finished_at", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def load_history_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """load_history over the run log in ``tables_dir``."""
    return load_history(read_table(spark, tables_dir, "load_runs"), read_table(spark, tables_dir, "load_batches"))
