"""Continuous ingest of landed lines into the warehouse table.

Lines arrive as a file stream in arrival order.  A line is used only when its id occurs
on no earlier line and is not stored.  Every earlier id is either stored (its first line
was valid and got inserted, or it was stored before) or rejected (its first line was
invalid), so the state to check against is the warehouse table itself plus a small
table of rejected ids, not a set of every id ever seen.

Each micro-batch keeps the first line per id within the batch, drops ids stored or
rejected earlier, quarantines invalid survivors and appends the rest in one commit.  A
batch replayed after a restart finds its own inserted rows already stored and rewrites
its own rejected-id and quarantine folders, so no line is lost or applied twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duka.operators.clean import survivors_with_reason, to_sales_rows
from duka.operators.durable import freeze, path_exists
from duka.schema import LINE_KEY, RAW_LINE_SCHEMA, SALES_KEY
from duka.sources.landing import listed_lines
from duka.sources.warehouse import create_sales_table, drop_stored, insert_if_absent, stored_loads, stored_near
from duka.streaming.common import file_stream, run_to_completion

log = logging.getLogger(__name__)


def ingest_batch(lines: DataFrame, batch_id: int, table: str, state_dir: str) -> int:
    """Apply one micro-batch of raw lines to ``table``; returns the rows inserted."""
    spark = lines.sparkSession
    rejected_dir = f"{state_dir.rstrip('/')}/rejected_ids"
    quarantine_dir = f"{state_dir.rstrip('/')}/quarantine"
    listed = listed_lines(lines)
    candidates = survivors_with_reason(listed)
    if path_exists(spark, rejected_dir):
        earlier = spark.read.parquet(rejected_dir).filter(F.col("batch_id") < batch_id).select(SALES_KEY)
        candidates = candidates.join(earlier, SALES_KEY, "left_anti")
    # Written once: the dedup shuffle then runs a single time for the stored-key
    # filter, the quarantine and the insert.
    candidates = freeze(candidates, "ingest-candidates")
    stored = stored_loads(spark, table)
    fresh = freeze(drop_stored(candidates, stored_near(stored, candidates), SALES_KEY), "ingest-fresh")
    rejected = fresh.filter(F.col("reason").isNotNull())
    rejected.select(SALES_KEY).write.mode("overwrite").parquet(f"{rejected_dir}/batch_id={batch_id}")
    null_ids = listed.filter(F.col(SALES_KEY).isNull()).select(*LINE_KEY, SALES_KEY, F.lit("null_id").alias("reason"))
    null_ids.unionByName(rejected.select(*LINE_KEY, SALES_KEY, "reason")).write.mode("overwrite").parquet(
        f"{quarantine_dir}/batch_id={batch_id}"
    )
    # fresh already excludes every stored key (the stream is the table's only writer).
    result = insert_if_absent(to_sales_rows(fresh.filter(F.col("reason").isNull())), table, keys_checked=True)
    log.info("ingest batch %d: %d rows inserted", batch_id, result.inserted_count)
    return result.inserted_count


def stream_ingest_raw(
    spark: SparkSession,
    lines_dir: str,
    table: str,
    state_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the continuous ingest over everything in ``lines_dir``; returns the table."""
    create_sales_table(spark, table)
    stream = file_stream(spark, lines_dir, RAW_LINE_SCHEMA, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, table, state_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    spark.catalog.refreshTable(table)
    return spark.table(table)
