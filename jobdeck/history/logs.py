"""Jobs over raw log lines. This is the largest table, and a single long-lived run can heavily skew it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobdeck.functions.log_lines import (
    MASK,
    parse_header_level,
    parse_header_message,
    parse_header_timestamp,
    is_header_line,
    mask_logged_passwords,
)
from jobdeck.functions.properties import PASSWORD_KEYS
from jobdeck.functions.times import truncate_to_day
from jobdeck.functions.values import concat_distinct_ordered, mask_digits
from jobdeck.history.launcher import get_launched_apps
from jobdeck.operators.skew import BLOCK, Probe, colocating_join, spread_join
from jobdeck.sources.scratch import materialize
from jobdeck.sources.tables import replace_table

CONTEXT_LINES = 3
MIN_MESSAGE_SHARE = 0.005

# Status line logged by the cluster client while polling. The capture groups are the application id and its state.
_REPORT_MARKER = "INFO Client: Application report for "
_REPORT_LINE_PATTERN = _REPORT_MARKER + r"(application_\d+_\d+) \(state: (\w+)\)"


def log_entries(logs: DataFrame) -> DataFrame:
    """Merge each header line and its continuation lines, such as a stack trace, into one log entry.

    Lines before a run's first header form an entry with a null timestamp and level. Skewed runs are split into
    blocks at header lines, so no entry spans two blocks and each block can be processed independently.
    """
    probe = Probe.of(logs)
    boundaries = probe.cuts(["run_id"], ["line_no"], allowed=is_header_line("line"))
    lines = probe.without_hot_copies(["run_id", "line_no"]).filter("line IS NOT NULL")
    partition_keys = ["run_id"]
    if boundaries:
        lines = boundaries.assign(lines)
        partition_keys = ["run_id", BLOCK]
    has_header = F.col("logged_at").isNotNull()
    last_header_line_no = F.max(F.when(has_header, F.col("line_no"))).over(
        Window.partitionBy(*partition_keys)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        lines.withColumn("logged_at", parse_header_timestamp("line"))
        .withColumn("entry", last_header_line_no)
        .groupBy(*partition_keys, "entry")
        .agg(
            F.min("line_no").alias("line_no"),
            F.max("logged_at").alias("logged_at"),
            F.sort_array(F.collect_set(F.struct("line_no", "line"))).alias("lines"),
        )
        .withColumn("text", F.array_join("lines.line", "\n"))
        .select(
            "run_id",
            "line_no",
            "logged_at",
            F.when(has_header, parse_header_level("text")).alias("level"),
            F.when(has_header, parse_header_message("text"))
            .otherwise(F.col("text"))
            .alias("message"),
            F.size("lines").cast("bigint").alias("line_count"),
        )
    )


def publish_log_entries(logs: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``log_entries`` table, partitioned by ``log_day``. Null timestamps go to ``undated``."""
    log_day = F.coalesce(truncate_to_day("logged_at").cast("string"), F.lit("undated"))
    entries = log_entries(logs).withColumn("log_day", log_day)
    return replace_table(entries, f"{output_dir}/log_entries", ["log_day"]).drop(
        "log_day"
    )


def first_error_context(logs: DataFrame) -> DataFrame:
    """Return each run's first error, the lines just before it, the error count and the number of prior warnings."""
    first_errors = materialize(
        logs.filter(is_header_line("line", ["ERROR"]))
        .distinct()
        .groupBy("run_id")
        .agg(
            F.min("line_no").alias("error_line_no"),
            parse_header_message(F.min_by("line", "line_no")).alias("message"),
            F.count("*").alias("error_count"),
        )
    )
    error_positions = first_errors.select("run_id", "error_line_no")
    preceding_lines = materialize(
        spread_join(logs, error_positions, ["run_id"], "inner", spread_by="line_no")
        .filter("line_no < error_line_no AND line IS NOT NULL")
        .select("run_id", "line_no", "line")
        .distinct()
    )
    warning_counts = (
        preceding_lines.filter(is_header_line("line", ["WARN"]))
        .groupBy("run_id")
        .agg(F.count("*").alias("warnings_before"))
    )
    # Spark applies the row_number limit in each task before the shuffle, so a skewed run never lands in one partition.
    recency_rank = F.row_number().over(
        Window.partitionBy("run_id").orderBy(F.desc("line_no"))
    )
    context = (
        preceding_lines.withColumn("nearness", recency_rank)
        .filter(F.col("nearness") <= CONTEXT_LINES)
        .groupBy("run_id")
        .agg(concat_distinct_ordered("line_no", "line", "\n").alias("context"))
    )
    return (
        first_errors.withColumnRenamed("error_line_no", "line_no")
        .join(warning_counts, "run_id", "left")
        .join(context, "run_id", "left")
        .fillna({"warnings_before": 0, "context": ""})
    )


def log_app_id_recovery(logs: DataFrame, events: DataFrame) -> DataFrame:
    """Extract each run's application id from its log and reconcile it with the id from its callbacks."""
    logged_apps = (
        logs.filter(F.col("line").contains(_REPORT_MARKER))
        .select(
            "run_id",
            "line_no",
            F.regexp_extract("line", _REPORT_LINE_PATTERN, 1).alias("app_id"),
            F.regexp_extract("line", _REPORT_LINE_PATTERN, 2).alias("state"),
        )
        .filter("app_id != ''")
        .distinct()
        .groupBy("run_id")
        .agg(
            F.count("*").alias("report_lines"),
            F.min_by("app_id", "line_no").alias("log_app_id"),
            F.max_by("state", "line_no").alias("last_state"),
        )
    )
    ids_match = F.col("event_app_id") == F.col("log_app_id")
    agreement = (
        F.when(ids_match, "same").when(~ids_match, "different").otherwise("recovered")
    )
    launched_apps = get_launched_apps(events).withColumnRenamed(
        "app_id", "event_app_id"
    )
    return logged_apps.join(launched_apps, "run_id", "left").withColumn(
        "agreement", agreement
    )


def redact_passwords(logs: DataFrame, props: DataFrame) -> DataFrame:
    """Deduplicate log lines and mask each run's configured passwords and any value logged as a password.

    Passwords are handled only as column values, so they never appear in query plans or Spark logs.
    """
    passwords = (
        props.filter(
            F.col("prop_key").isin(*PASSWORD_KEYS) & (F.col("prop_value") != "")
        )
        .groupBy("run_id")
        .agg(
            *[
                F.max(F.when(F.col("prop_key") == key, F.col("prop_value"))).alias(key)
                for key in PASSWORD_KEYS
            ]
        )
    )
    redacted = F.col("line")
    for key in PASSWORD_KEYS:
        redacted = F.replace(redacted, F.coalesce(key, F.lit("")), F.lit(MASK))
    return (
        colocating_join(
            logs.select("run_id", "line_no", "line"),
            passwords,
            "run_id",
            told_apart_by="line_no",
        )
        .withColumn("redacted", mask_logged_passwords(redacted))
        .selectExpr(
            "run_id",
            "line_no",
            "redacted AS line",
            "redacted IS DISTINCT FROM line AS changed",
            BLOCK,
        )
        .distinct()
        .drop(BLOCK)
    )


def frequent_log_messages(
    logs: DataFrame, min_share: float = MIN_MESSAGE_SHARE
) -> DataFrame:
    """Return exact counts of the digit-masked message patterns that cover at least ``min_share`` of header lines."""
    counts = (
        logs.filter(is_header_line("line"))
        .groupBy(
            parse_header_level("line").alias("level"),
            mask_digits(parse_header_message("line")).alias("pattern"),
        )
        .agg(F.count("*").alias("line_count"))
    )
    return counts.filter(
        F.col("line_count") / counts.select(F.sum("line_count")).scalar() >= min_share
    )
