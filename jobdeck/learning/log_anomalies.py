"""Score each run's log for anomalies against its job's baseline, regardless of run status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobdeck.functions.log_lines import (
    parse_header_level,
    parse_header_message,
    is_header_line,
    mask_logged_passwords,
)
from jobdeck.functions.runs import JOB_KEY_COLUMNS
from jobdeck.functions.values import mask_digits
from jobdeck.operators.skew import optional_lookup, spread_join
from jobdeck.sources.scratch import materialize

# Weight of the global prior, in runs. A job's own history dominates once it has more runs than this.
_PRIOR_RUNS = 2.0

# Variance floor for the logarithm of a pattern's line count per run.
_MIN_VOLUME_VARIANCE = 0.25


def log_anomaly_scores(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each logged run's ``anomaly_score`` in bits and the first line number of its most anomalous pattern.

    A pattern is any log line, including stack traces and job output, with the timestamp removed and numbers masked.
    Each run is compared with the other runs of its job (leave-one-out). The score sums three surprisal terms:
    ``rare_score`` for patterns that are rare in those runs, ``missing_score`` for common patterns absent from this run,
    and ``volume_score`` for unusually high or low pattern counts. Runs missing from ``runs`` are treated as one job.
    Log lines may contain secrets, so the result includes a line number rather than the text.
    """
    run_patterns = materialize(_aggregate_run_patterns(logs, runs))
    baselines = materialize(_compute_job_baselines(run_patterns))
    job_runs = F.col("job_runs")
    pattern_runs = F.col("pattern_runs")
    volume = F.col("volume")

    def compute_surprisal(matching_runs: Column, prior: Column) -> Column:
        return -F.log2(
            (matching_runs + prior * _PRIOR_RUNS) / (job_runs - 1 + _PRIOR_RUNS)
        )

    presence_score = compute_surprisal(pattern_runs - 1, F.col("share"))
    absence_score = compute_surprisal(
        F.greatest(job_runs - 1 - pattern_runs, F.lit(0)), 1 - F.col("share")
    )
    # A pattern unique to this run has an expected count of 1, so many occurrences score higher than a single one.
    mean = F.zeroifnull(F.try_divide(F.col("volumes") - volume, pattern_runs - 1))
    variance = (
        F.try_divide(F.col("squared_volumes") - volume**2, pattern_runs - 1) - mean**2
    )
    volume_score = F.zeroifnull(
        F.log2(
            1 + (volume - mean) ** 2 / F.greatest(variance, F.lit(_MIN_VOLUME_VARIANCE))
        )
    )

    # Avoid enumerating missing patterns: take the job's total absence score and subtract that of the patterns present.
    absence_totals = materialize(
        baselines.groupBy("job").agg(F.sum(absence_score).alias("if_all_absent"))
    )
    baselines_with_totals = spread_join(
        baselines, absence_totals, ["job"], "inner", spread_by="pattern"
    )
    run_scores = (
        spread_join(
            run_patterns,
            baselines_with_totals,
            ["job", "pattern"],
            "inner",
            spread_by="run_id",
        )
        .groupBy("run_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(presence_score).alias("rare_score"),
            F.greatest(F.max("if_all_absent") - F.sum(absence_score), F.lit(0.0)).alias(
                "missing_score"
            ),
            F.sum(volume_score).alias("volume_score"),
            F.max(F.struct(presence_score + volume_score, "first_line_no"))[
                "first_line_no"
            ].alias("oddest_line_no"),
        )
    )
    score = F.col("rare_score") + F.col("missing_score") + F.col("volume_score")
    return (
        runs.select("run_id", *JOB_KEY_COLUMNS)
        .join(run_scores, "run_id", "right")
        .withColumn("anomaly_score", score)
    )


def _aggregate_run_patterns(logs: DataFrame, runs: DataFrame) -> DataFrame:
    line = F.col("line")
    content = F.when(
        is_header_line(line),
        F.concat_ws(" ", parse_header_level(line), parse_header_message(line)),
    ).otherwise(line)
    return (
        logs.select(
            "run_id",
            "line_no",
            F.xxhash64(mask_digits(mask_logged_passwords(content))).alias("pattern"),
        )
        .distinct()
        .groupBy("run_id", "pattern")
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line_no"))
        .transform(
            optional_lookup,
            runs.select("run_id", *JOB_KEY_COLUMNS),
            "run_id",
            spread_by="pattern",
        )
        .withColumns(
            {
                "volume": F.log("lines"),
                "job": F.xxhash64(F.to_json(F.array(*JOB_KEY_COLUMNS))),
            }
        )
        .drop(*JOB_KEY_COLUMNS)
    )


def _compute_job_baselines(run_patterns: DataFrame) -> DataFrame:
    """Compute run counts and volume statistics per job and pattern, plus the ``share`` of all runs that log it."""
    run_counts = materialize(
        run_patterns.groupBy("job").agg(F.count_distinct("run_id").alias("job_runs"))
    )
    share = F.col("count") / (run_counts.select(F.sum("job_runs")).scalar() + 1)
    global_shares = materialize(
        run_patterns.groupBy("pattern").count().select("pattern", share.alias("share"))
    )
    baselines = run_patterns.groupBy("job", "pattern").agg(
        F.count("*").alias("pattern_runs"),
        F.sum("volume").alias("volumes"),
        F.sum(F.col("volume") ** 2).alias("squared_volumes"),
    )
    baselines_with_shares = optional_lookup(
        baselines, global_shares, "pattern", spread_by="job"
    )
    return optional_lookup(
        baselines_with_shares, run_counts, "job", spread_by="pattern"
    )
