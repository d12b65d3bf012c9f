"""Parse and summarize application reports fetched from the cluster's history service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobdeck.functions.reports import FAILED_STATUSES, parse_report
from jobdeck.functions.values import mask_digits, normalize_whitespace
from jobdeck.sources.scratch import materialize

REPORT_COLUMNS = ("app_state", "final_status", "diagnostics")


def parse_fetches(raw: DataFrame) -> DataFrame:
    """Parse each ``body`` into ``REPORT_COLUMNS``. Malformed bodies are flagged and kept without failing the job."""
    report = F.col("report")
    # explode() stops the optimizer from inlining the parse expression into every filter and field that uses it.
    return raw.withColumn("report", F.explode(F.array(parse_report("body")))).select(
        *[column for column in raw.columns if column != "body"],
        report["appState"].alias("app_state"),
        report["finalAppStatus"].alias("final_status"),
        report["diagnosticsInfo"].alias("diagnostics"),
        report.isNull().alias("is_malformed"),
        F.when(report.isNull(), F.col("body")).alias("malformed_body"),
    )


def app_report_scan(raw: DataFrame) -> DataFrame:
    """Return one parsed row per distinct fetch."""
    return (
        parse_fetches(raw)
        .select("app_id", "fetch_no", *REPORT_COLUMNS, "is_malformed")
        .distinct()
    )


def get_malformed_fetches(parsed_reports: DataFrame) -> DataFrame:
    """Return distinct ``parse_fetches`` rows whose body is not a JSON object, with the raw body, for quarantine."""
    malformed = parsed_reports.filter("is_malformed").withColumnRenamed(
        "malformed_body", "body"
    )
    return malformed.select("app_id", "fetch_no", "fetched_at", "body").distinct()


def report_ordering_struct(*columns: str) -> Column:
    """Build a struct whose maximum is the latest well-formed fetch, so a malformed response never overrides it."""
    return F.when(~F.col("is_malformed"), F.struct("fetch_no", *columns))


def current_reports(parsed_reports: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each application's latest well-formed ``parse_fetches`` row, or nulls if it has none."""
    latest = parsed_reports.groupBy("app_id").agg(
        F.max(report_ordering_struct(*columns)).alias("latest")
    )
    return latest.select("app_id", *[f"latest.{column}" for column in columns])


def get_failed_apps(raw: DataFrame) -> DataFrame:
    """Return ``app_id``, ``fetched_at`` and ``diagnostics`` for applications currently reported as failed."""
    latest_reports = current_reports(
        parse_fetches(raw), "fetched_at", "final_status", "diagnostics"
    )
    return latest_reports.filter(F.col("final_status").isin(*FAILED_STATUSES)).drop(
        "final_status"
    )


def failure_signatures(raw: DataFrame) -> DataFrame:
    """Group failed applications by the first line of their diagnostics, with digits masked."""
    first_line = F.regexp_extract(F.coalesce("diagnostics", F.lit("")), r"\S[^\n]*", 0)
    signatures = (
        get_failed_apps(raw)
        .groupBy(normalize_whitespace(mask_digits(first_line)).alias("signature"))
        .agg(
            F.count("*").alias("app_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.min("app_id").alias("example_app_id"),
        )
        .transform(materialize)
    )
    share = (F.col("app_count") / signatures.select(F.sum("app_count")).scalar()).alias(
        "share"
    )
    return signatures.select(
        "signature", "app_count", share, "first_seen", "last_seen", "example_app_id"
    )
