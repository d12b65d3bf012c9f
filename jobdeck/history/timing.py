"""Reports on run durations, overlapping runs, and active job and user counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobdeck.functions.runs import JOB_KEY_COLUMNS, RUN_ORDER_COLUMNS
from jobdeck.functions.times import truncate_to_day, seconds_between, truncate_to_week
from jobdeck.operators.intervals import overlaps
from jobdeck.operators.ordered import add_trailing_values

BASELINE_RUNS = 10
MIN_BASELINE_RUNS = 5
REGRESSION_FACTOR = 2
REGRESSION_MARGIN_SECONDS = 60
ACTIVITY_WINDOW_DAYS = 7

# Quantile rank error is at most 1/10,000 of the group size; distinct count error is about 0.8%.
_QUANTILE_ACCURACY = 10_000
_SKETCH_LG_CONFIG_K = 14


def duration_regressions(runs: DataFrame) -> DataFrame:
    """Find runs that exceed the median duration of the job's previous ten runs by both over 2x and over a minute."""
    durations = runs.filter("ended_at > started_at").select(
        *JOB_KEY_COLUMNS,
        *RUN_ORDER_COLUMNS,
        seconds_between("started_at", "ended_at").alias("seconds"),
    )
    count = F.size("recent")
    median = (
        F.get("recent", F.shiftright(count - 1, 1))
        + F.get("recent", F.shiftright(count, 1))
    ) / 2
    seconds = F.col("seconds")
    baseline = F.col("baseline")
    return (
        add_trailing_values(
            durations, JOB_KEY_COLUMNS, RUN_ORDER_COLUMNS, "seconds", BASELINE_RUNS
        )
        .filter(count >= MIN_BASELINE_RUNS)
        .withColumn("recent", F.sort_array("recent"))
        .withColumn("baseline", median)
        .filter(
            (seconds > baseline * REGRESSION_FACTOR)
            & (seconds > baseline + REGRESSION_MARGIN_SECONDS)
        )
        .select(
            "run_id",
            *JOB_KEY_COLUMNS,
            seconds.cast("double"),
            baseline.cast("double").alias("baseline_seconds"),
        )
        .withColumn("ratio", seconds / F.col("baseline_seconds"))
    )


def overlapping_runs(runs: DataFrame) -> DataFrame:
    """Find runs that overlapped other runs of the same job and may have caused write conflicts on its output."""
    return (
        overlaps(
            runs.filter("ended_at > started_at"),
            JOB_KEY_COLUMNS,
            "run_id",
            "started_at",
            "ended_at",
        )
        .filter("overlap_count > 0")
        .withColumn("overlap_seconds", F.col("overlap_seconds").cast("double"))
    )


def duration_percentiles(runs: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 run durations per cluster, job type and week using mergeable sketches."""
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    seconds = seconds_between("started_at", "ended_at").cast("double")
    return (
        runs.filter("ended_at >= started_at")
        .groupBy(
            "cluster_id", "job_type", truncate_to_week("started_at").alias("week_start")
        )
        .agg(
            F.count("*").alias("run_count"),
            F.percentile_approx(
                seconds, list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def active_counts_rolling(runs: DataFrame) -> DataFrame:
    """Compute rolling seven-day run counts and approximate distinct job and user counts per cluster and day.

    Runs are pre-aggregated into two HyperLogLog sketches per day, so only the sketches are exploded into the windows.
    """
    # JSON encoding distinguishes null from any name and stops the sketch from skipping empty strings.
    job_key = F.to_json(F.array(*JOB_KEY_COLUMNS))
    user_key = F.when(
        F.col("submit_user").isNotNull(), F.to_json(F.array("submit_user"))
    )
    daily = runs.groupBy("cluster_id", truncate_to_day("started_at").alias("day")).agg(
        F.count("*").alias("runs"),
        F.hll_sketch_agg(job_key, _SKETCH_LG_CONFIG_K).alias("jobs"),
        F.hll_sketch_agg(user_key, _SKETCH_LG_CONFIG_K).alias("users"),
    )
    return (
        daily.withColumn(
            "run_day",
            F.explode(F.sequence("day", F.date_add("day", ACTIVITY_WINDOW_DAYS - 1))),
        )
        .groupBy("cluster_id", "run_day")
        .agg(
            F.sum("runs").alias("run_count"),
            F.hll_sketch_estimate(F.hll_union_agg("jobs")).alias("active_jobs"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"),
            F.max("day").alias("last_active_day"),
        )
        .filter("last_active_day = run_day")
        .drop("last_active_day")
    )
