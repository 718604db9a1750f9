"""Landing-side views and audits: what was listed, read, kept, rejected and compared.

All of these start from the listed raw lines (see ``duka.sources.landing``); the
comparisons with the warehouse join cleaned rows to stored rows on transaction_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duka.operators import dedup, profile
from duka.operators.clean import clean_sales as _clean_sales
from duka.operators.clean import quarantine
from duka.plans.jobs import clean_sales_logged as _clean_logged
from duka.plans.tables_dir import over_landing, over_landing_and_store, over_listing
from duka.schema import COMPARED_COLUMNS, SALES_KEY
from duka.sources import landing


def extract_raw_sales(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of every listed sales CSV, header-aligned, missing tokens as NULL."""
    return landing.listed_lines(lines)


def clean_sales(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Listed lines to cleaned warehouse rows (keep-first, validate, cast, derive)."""
    return _clean_sales(landing.listed_lines(lines))


def clean_sales_logged(files: DataFrame, lines: DataFrame) -> DataFrame:
    """clean_sales as a job step: logs the dedup counts and NULLs per cleaned column."""
    return _clean_logged(landing.listed_lines(lines))


def dedup_audit(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines in, lines without id, distinct ids kept and duplicates removed by keep-first."""
    return dedup.dedup_audit(landing.listed_lines(lines))


def null_profile(files: DataFrame, lines: DataFrame) -> DataFrame:
    """NULL counts per column of the cleaned sales, only columns that have any."""
    return profile.null_profile(clean_sales(files, lines))


def raw_null_profile(files: DataFrame, lines: DataFrame) -> DataFrame:
    """NULL counts per raw sale column after missing-value tokens, before any cleaning."""
    return profile.raw_null_profile(landing.listed_lines(lines))


def file_row_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines per listed object, 0 for header-only or empty objects."""
    return landing.file_line_counts(files, lines)


def validate_raw_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Quarantine: NULL-id lines and rejected keep-first survivors, with the first reason."""
    return quarantine(landing.listed_lines(lines))


def quarantine_summary(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per object and reason, how many of its lines the quarantine holds.

    Tells the team which landed files carry the bad lines and of what kind, so they can
    be fixed at the source: source_file, reason, lines, first_line.
    """
    q = quarantine(landing.listed_lines(lines))
    return q.groupBy("source_file", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.min("line_no").alias("first_line")
    )


def duplicate_id_conflicts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Ids on two or more lines: line count, distinct versions and the line that wins."""
    return dedup.duplicate_id_conflicts(landing.listed_lines(lines))


def skipped_objects(files: DataFrame) -> DataFrame:
    """Objects the ingest does not read, with the reason (outside_prefix or not_csv)."""
    return landing.skipped_objects(files)


def header_drift(files: DataFrame) -> DataFrame:
    """Distinct headers of listed objects: files, missing and extra columns, reordering."""
    return profile.header_drift(landing.listed_objects(files))


def payment_label_variants(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Non-canonical payment labels, their line counts and the label they likely mean."""
    return profile.payment_label_variants(landing.listed_lines(lines))


def phone_format_issues(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Malformed phones grouped by kind of defect, with counts and an example."""
    return profile.phone_format_issues(landing.listed_lines(lines))


def late_arrivals(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per sale month: lines, lines landed a month or more after the month ended, max delay.

    Lines are first reduced to counts per (object, sale month), which is small, and only
    then joined to the listing for the landing time.  Landing times are compared as UTC
    instants with month boundaries at UTC midnight, independent of the session zone.
    """
    from duka.functions.columns import parse_sale_time

    ts = parse_sale_time(F.col("transaction_date"))
    per_file = (
        landing.listed_lines(lines)
        .select("source_file", ts.alias("ts"))
        .filter(F.col("ts").isNotNull())
        .groupBy("source_file", F.year("ts").alias("year"), F.month("ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    landed = landing.listed_objects(files).select(
        F.col("object_key").alias("source_file"), F.unix_seconds("landed_at").alias("landed_s")
    )
    month_start = F.make_date("year", "month", F.lit(1))
    end_s = F.unix_date(F.add_months(month_start, 1)).cast("bigint") * 86400
    late_s = F.unix_date(F.add_months(month_start, 2)).cast("bigint") * 86400
    j = per_file.join(landed, "source_file")
    return j.groupBy("year", "month").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum(F.when(F.col("landed_s") >= late_s, F.col("n")).otherwise(0)).cast("bigint").alias("late_lines"),
        F.greatest(F.max(F.floor((F.col("landed_s") - end_s) / 86400)), F.lit(0)).cast("int").alias("max_delay_days"),
    ).select(F.col("year").cast("int"), F.col("month").cast("int"), "lines", "late_lines", "max_delay_days")


def _compare(offered: DataFrame, stored: DataFrame) -> DataFrame:
    """Offered rows left-joined to their stored rows, with per-column equality flags."""
    s = stored.select(
        F.col(SALES_KEY), F.lit(True).alias("_stored"), *[F.col(c).alias(f"_s_{c}") for c in COMPARED_COLUMNS]
    )
    j = offered.join(s, SALES_KEY, "left")
    return j.select(
        "*", *[F.col(c).eqNullSafe(F.col(f"_s_{c}")).alias(f"_eq_{c}") for c in COMPARED_COLUMNS]
    )


def load_audit_of(offered: DataFrame, stored: DataFrame) -> DataFrame:
    """offered, inserted (id absent), stored_same and stored_changed counts of one load."""
    j = _compare(offered, stored)
    all_same = F.lit(True)
    for c in COMPARED_COLUMNS:
        all_same = all_same & F.col(f"_eq_{c}")
    stored_flag = F.coalesce(F.col("_stored"), F.lit(False))
    return j.agg(
        F.count(F.lit(1)).cast("bigint").alias("offered"),
        F.count_if(~stored_flag).cast("bigint").alias("inserted"),
        F.count_if(stored_flag & all_same).cast("bigint").alias("stored_same"),
        F.count_if(stored_flag & ~all_same).cast("bigint").alias("stored_changed"),
    )


def resent_key_conflicts_of(offered: DataFrame, stored: DataFrame) -> DataFrame:
    """Offered rows whose id is stored with different values; the stored row stands."""
    j = _compare(offered, stored).filter(F.col("_stored"))
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"_eq_{c}"), F.lit(c)) for c in COMPARED_COLUMNS])
    )
    return (
        j.select(
            SALES_KEY,
            F.col("_s_transaction_date").alias("stored_date"),
            F.col("transaction_date").alias("offered_date"),
            F.col("_s_amount").alias("stored_amount"),
            F.col("amount").alias("offered_amount"),
            changed.alias("changed_columns"),
        ).filter(F.size("changed_columns") > 0)
    )


def reconciliation_of(offered: DataFrame, stored: DataFrame) -> DataFrame:
    """Per (year, month): ids only in the cleaned landing data, only stored, or in both."""
    c = offered.select(SALES_KEY, F.col("year").alias("_cy"), F.col("month").alias("_cm"), F.lit(True).alias("_c"))
    s = stored.select(SALES_KEY, F.col("year").alias("_sy"), F.col("month").alias("_sm"), F.lit(True).alias("_s"))
    j = c.join(s, SALES_KEY, "full_outer")
    in_s = F.coalesce(F.col("_s"), F.lit(False))
    in_c = F.coalesce(F.col("_c"), F.lit(False))
    return (
        j.select(
            F.when(in_s, F.col("_sy")).otherwise(F.col("_cy")).cast("int").alias("year"),
            F.when(in_s, F.col("_sm")).otherwise(F.col("_cm")).cast("int").alias("month"),
            in_c.alias("in_c"),
            in_s.alias("in_s"),
        )
        .groupBy("year", "month")
        .agg(
            F.count_if(F.col("in_c") & ~F.col("in_s")).cast("bigint").alias("raw_only"),
            F.count_if(~F.col("in_c") & F.col("in_s")).cast("bigint").alias("stored_only"),
            F.count_if(F.col("in_c") & F.col("in_s")).cast("bigint").alias("both"),
        )
    )


def load_audit(files: DataFrame, lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Offered rows of a load: inserted, already stored unchanged, already stored changed."""
    return load_audit_of(clean_sales(files, lines), stored)


def resent_key_conflicts(files: DataFrame, lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Cleaned rows whose id is stored with other values (the stored row stands)."""
    return resent_key_conflicts_of(clean_sales(files, lines), stored)


def raw_vs_stored_reconciliation(files: DataFrame, lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Per (year, month): ids only in the cleaned landing data, only stored, or in both."""
    return reconciliation_of(clean_sales(files, lines), stored)


extract_raw_sales_from_dir = over_landing(extract_raw_sales)
clean_sales_from_dir = over_landing(clean_sales_logged)
dedup_audit_from_dir = over_landing(dedup_audit)
null_profile_from_dir = over_landing(null_profile)
raw_null_profile_from_dir = over_landing(raw_null_profile)
file_row_counts_from_dir = over_landing(file_row_counts)
validate_raw_rows_from_dir = over_landing(validate_raw_rows)
duplicate_id_conflicts_from_dir = over_landing(duplicate_id_conflicts)
quarantine_summary_from_dir = over_landing(quarantine_summary)
payment_label_variants_from_dir = over_landing(payment_label_variants)
phone_format_issues_from_dir = over_landing(phone_format_issues)
late_arrivals_from_dir = over_landing(late_arrivals)
skipped_objects_from_dir = over_listing(skipped_objects)
header_drift_from_dir = over_listing(header_drift)
load_audit_from_dir = over_landing_and_store(load_audit)
resent_key_conflicts_from_dir = over_landing_and_store(resent_key_conflicts)
raw_vs_stored_reconciliation_from_dir = over_landing_and_store(raw_vs_stored_reconciliation)
