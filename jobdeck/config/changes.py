"""Configuration diffs: across a job's history, against its job file, and between successful and failed runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobdeck.config.job_files import parse_file_properties
from jobdeck.functions.properties import PASSWORD_KEYS, is_unparseable
from jobdeck.functions.runs import JOB_KEY_COLUMNS, RUN_ORDER_COLUMNS
from jobdeck.operators.ordered import (
    max_agg,
    running,
    find_consecutive_ranges,
    count_agg,
    as_of_join,
)
from jobdeck.operators.skew import (
    Probe,
    measure_bytes,
    profile_sizes_by_key,
    spread_join,
    task_count,
)
from jobdeck.sources.scratch import materialize

# The working directory differs on every run, and passwords must not leak into reports.
DIFF_EXCLUDED_KEYS = ("working.dir", *PASSWORD_KEYS)

# Prefix of the placeholders that the scheduler substitutes when it launches a run.
SCHEDULER_PLACEHOLDER = "${flow."


def job_config_history(runs: DataFrame, props: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per job and key, with one period for consecutive runs that share a value.

    A period ends at the next run that has a different value or lacks the key. Runs without any properties are
    skipped.
    """
    # Shuffle properties with a surrogate key instead of the job key columns: the row number of the job's latest run,
    # kept stable by the checkpoint. Positions count backwards from that run, so open periods are those that start at 0.
    order_cols = [*RUN_ORDER_COLUMNS, "row_no"]
    row_no = F.monotonically_increasing_id().alias("row_no")
    runs_with_props = materialize(
        _filter_runs_with_properties(runs, props).select(
            *JOB_KEY_COLUMNS, *RUN_ORDER_COLUMNS, row_no
        )
    )
    numbered_runs = materialize(
        running(
            runs_with_props,
            JOB_KEY_COLUMNS,
            order_cols,
            after={"place": count_agg(), "latest": max_agg(F.struct(*order_cols))},
        )
        .withColumn("job_no", F.coalesce("latest.row_no", "row_no"))
        .drop("latest", "row_no")
    )
    run_positions = numbered_runs.select("run_id", "job_no", "place")
    prop_values = spread_join(
        _drop_excluded_keys(props),
        run_positions,
        ["run_id"],
        "inner",
        spread_by="prop_key",
    )
    periods = find_consecutive_ranges(
        prop_values, ["job_no", "prop_key", "prop_value"], "place"
    )
    next_runs = numbered_runs.selectExpr(
        "job_no", "place + 1 AS start", "started_at AS valid_to"
    )
    closed_periods = periods.filter("start > 0").join(next_runs, ["job_no", "start"])
    first_runs = numbered_runs.withColumnsRenamed(
        {"run_id": "first_run_id", "started_at": "valid_from"}
    )
    return (
        closed_periods.unionByName(
            periods.filter("start = 0"), allowMissingColumns=True
        )
        .withColumn("place", F.col("start") + F.col("length") - 1)
        .join(first_runs, ["job_no", "place"])
        .selectExpr(
            "first_run_id",
            "prop_key",
            *JOB_KEY_COLUMNS,
            "prop_value",
            "valid_from",
            "valid_to",
            "length AS run_count"
        )
    )


def run_overrides(runs: DataFrame, props: DataFrame, job_files: DataFrame) -> DataFrame:
    """Return properties that a run ``added``, ``removed`` or ``changed`` relative to its latest parseable job file.

    Run properties are matched to file entries by run and key, so they do not need a file id up front. Only unmatched
    properties are shuffled again to look it up.
    """
    # A duplicated run_id may map to several files. Wrapping file_id in a struct makes min pick a null first.
    first_file_id = F.min(F.struct("file_id")).over(Window.partitionBy("run_id"))[
        "file_id"
    ]
    run_files = materialize(
        as_of_join(
            runs.select("run_id", *JOB_KEY_COLUMNS, "started_at"),
            materialize(job_files.filter(~is_unparseable("body")).drop("body")),
            JOB_KEY_COLUMNS,
            at="started_at",
            since="uploaded_at",
            version_id="file_id",
        )
        .select("run_id", "file_id")
        .transform(_filter_runs_with_properties, props)
        .withColumn("further_file", F.nullif("file_id", first_file_id))
    )
    file_entries = materialize(parse_file_properties(job_files))
    # A file's entries are compared once per run that used it, and each copy includes a run_id.
    file_sizes = profile_sizes_by_key(
        file_entries.withColumn("run_id", F.lit(0)), "file_id"
    )
    file_usage = file_sizes.join(run_files.groupBy("file_id").count(), "file_id")
    num_tasks = task_count(
        props.sparkSession,
        measure_bytes(props) + measure_bytes(file_usage, times="count"),
    )
    file_props = spread_join(
        run_files,
        file_entries,
        ["file_id"],
        "inner",
        spread_by="run_id",
        tasks=num_tasks,
    )
    run_props = _replicate_props_per_file(
        _deduplicate_hot_keys(props, num_tasks).filter("run_id IS NOT NULL"),
        run_files,
        num_tasks,
    )
    prop_values = file_props.unionByName(run_props, allowMissingColumns=True)
    file_value = F.col("file_value")
    run_value = F.col("run_value")
    change_type = (
        F.when(file_value.isNull(), "added")
        .when(run_value.isNull(), "removed")
        .when(
            (file_value != run_value) & ~file_value.contains(SCHEDULER_PLACEHOLDER),
            "changed",
        )
    )
    differences = materialize(
        _align_property_values(
            prop_values,
            "further_file",
            F.isnotnull("file_id"),
            "file_value",
            "run_value",
            num_tasks,
            ["file_id"],
        )
        .withColumn("file_id", F.coalesce("file_id", "further_file"))
        .select(
            "run_id",
            "prop_key",
            "file_id",
            change_type.alias("change"),
            "file_value",
            "run_value",
        )
        .filter("change IS NOT NULL")
    )
    unmatched_props = differences.filter("file_id IS NULL").drop("file_id")
    first_files = (
        run_files.filter("further_file IS NULL")
        .drop("further_file")
        .dropDuplicates(["run_id"])
    )
    added_props = spread_join(
        unmatched_props, first_files, ["run_id"], "inner", "prop_key", num_tasks
    )
    return differences.filter("file_id IS NOT NULL").unionByName(added_props)


def config_change_before_failure(
    run_outcomes: DataFrame, props: DataFrame
) -> DataFrame:
    """Diff a failed run's properties against its job's immediately preceding run, if that succeeded, ignoring dates."""
    eligible_runs = materialize(
        _filter_runs_with_properties(run_outcomes, props)
        .filter("failed IS NOT NULL")
        .select(*JOB_KEY_COLUMNS, *RUN_ORDER_COLUMNS, "failed")
    )
    regressions = materialize(
        running(
            eligible_runs,
            JOB_KEY_COLUMNS,
            RUN_ORDER_COLUMNS,
            before={"previous": max_agg(F.struct(*RUN_ORDER_COLUMNS, "failed"))},
        )
        .filter("failed AND NOT previous.failed")
        .select("run_id", F.col("previous.run_id").alias("good_run_id"))
    )
    compared_runs = regressions.withColumn(
        "side", F.explode(F.array("run_id", "good_run_id"))
    )
    num_tasks = task_count(props.sparkSession, measure_bytes(props))
    props_by_side = _deduplicate_hot_keys(props, num_tasks).withColumnRenamed(
        "run_id", "side"
    )
    prop_values = spread_join(
        props_by_side,
        compared_runs,
        ["side"],
        "inner",
        spread_by="prop_key",
        tasks=num_tasks,
    )
    is_good_run = F.col("side") == F.col("good_run_id")
    value_pairs = _align_property_values(
        prop_values, "good_run_id", is_good_run, "good_value", "failed_value", num_tasks
    )
    return value_pairs.filter(
        ~_mask_dates("good_value").eqNullSafe(_mask_dates("failed_value"))
    )


def compute_config_fingerprints(props: DataFrame) -> DataFrame:
    """Compute a ``fingerprint`` per run that is equal for runs with the same properties, ignoring dates."""
    hashes = _drop_excluded_keys(props).select(
        "run_id", F.xxhash64("prop_key", _mask_dates("prop_value")).alias("hash")
    )
    return (
        hashes.distinct().groupBy("run_id").agg(F.bit_xor("hash").alias("fingerprint"))
    )


def _filter_runs_with_properties(runs: DataFrame, props: DataFrame) -> DataFrame:
    return runs.join(props.select("run_id").distinct(), "run_id", "semi")


def _drop_excluded_keys(props: DataFrame) -> DataFrame:
    return props.filter(~F.col("prop_key").isin(*DIFF_EXCLUDED_KEYS))


def _deduplicate_hot_keys(props: DataFrame, num_tasks: int) -> DataFrame:
    return Probe.of(props, num_tasks).without_hot_copies(["run_id", "prop_key"])


def _replicate_props_per_file(
    props: DataFrame, run_files: DataFrame, num_tasks: int
) -> DataFrame:
    """Return the properties unchanged for each run's first file, plus a copy for each ``further_file`` of the run."""
    extra_files = run_files.filter("further_file IS NOT NULL").drop("file_id")
    if extra_files.isEmpty():
        return props
    replicated_props = spread_join(
        props, extra_files, ["run_id"], "inner", "prop_key", num_tasks
    )
    return props.unionByName(replicated_props, allowMissingColumns=True)


def _align_property_values(
    prop_values: DataFrame,
    baseline_id_col: str,
    is_left: Column,
    left_alias: str,
    right_alias: str,
    num_tasks: int,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Pivot to one row per run, non-excluded key and baseline, with each side's ``prop_value`` or null if absent.

    The ``passthrough_cols`` are taken from whichever side has them.
    """
    value = F.col("prop_value")
    value_aggs = [
        F.max(F.when(is_left, value)).alias(left_alias),
        F.max(F.when(~is_left, value)).alias(right_alias),
    ]
    # Repartition first so Spark does not sort whole input partitions for a partial aggregation that removes no rows.
    return (
        _drop_excluded_keys(prop_values)
        .repartition(num_tasks, "run_id", "prop_key")
        .groupBy("run_id", "prop_key", baseline_id_col)
        .agg(*value_aggs, *[F.max(name).alias(name) for name in passthrough_cols])
    )


def _mask_dates(column: str) -> Column:
    return F.regexp_replace(column, r"\d{4}-\d\d-\d\d", "0000-00-00")
