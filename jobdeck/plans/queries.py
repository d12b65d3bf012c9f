"""Run the built-in jobs on a directory of tables and return their output.

Tables and results are written under ``output_dir``, or to a temporary directory if none is given.
"""

from datetime import date
from functools import partial, reduce
from itertools import pairwise
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobdeck.jobs import (
    CheckFailed,
    Job,
    SqlSession,
    backfill,
    run_job,
    run_steps,
    run_together,
)
from jobdeck.jobs.runner import with_date_range
from jobdeck.session import run_concurrently
from jobdeck.sources import files
from jobdeck.sources.exports import read_export
from jobdeck.sources.scratch import scratch_folder
from jobdeck.sources.tables import SCHEMAS, read_table

JOBS_DIR = f"file:{Path(__file__).resolve().with_name('jobs')}"
EXPORT_FORMATS = ("csv", "tsv", "json", "parquet")
BATCHES = 3


def load_job(
    spark: SparkSession, name: str, data_dir: str | None, output_dir: str
) -> Job:
    """Load the built-in job ``name``, configured to read from ``data_dir`` with the declared schemas.

    The job uses ``output_dir`` as its warehouse and writes its output to the ``result`` subdirectory.
    """
    job = Job.load(spark, f"{JOBS_DIR}/{name}.job")
    base_dir = files.qualify_path(spark, output_dir)
    return job.override(
        {
            **(
                {}
                if job.namespace("run.")
                else {
                    "run.project": "warehouse",
                    "run.flow": name,
                    "run.execution": "1",
                }
            ),
            **{f"schema.{table}": SCHEMAS[table] for table in job.namespace("input.")},
            "data.dir": files.qualify_path(spark, data_dir) if data_dir else "",
            "warehouse.dir": base_dir,
            "output": f"{base_dir}/result",
        }
    )


def pricing_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate line item quantities and prices by return flag and status, using a parameterized inline query."""
    return _run_job_and_read_result(spark, "pricing_summary", data_dir, output_dir)


def nation_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report revenue by nation and order year, with the dates and orders table supplied as variables."""
    return _run_job_and_read_result(spark, "nation_revenue", data_dir, output_dir)


def daily_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report event readings per local day, using job-specific time zone and cast settings."""
    return _run_job_and_read_result(spark, "daily_readings", data_dir, output_dir)


def orders_by_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage orders, write them partitioned by status, overwrite one partition and summarize the table."""
    return _run_job_and_read_result(spark, "orders_by_status", data_dir, output_dir)


def revenue_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load revenue by supplier, by month and by returned part with a single multi-table insert."""
    return _run_job_and_read_result(spark, "revenue_summaries", data_dir, output_dir)


def returned_part_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the words in the names of parts returned in bulk, with subtotals, using the legacy SQL dialect."""
    return _run_job_and_read_result(spark, "returned_part_words", data_dir, output_dir)


def segment_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List a segment's customers with nation and region, using a custom transform with arguments and side inputs."""
    return _run_job_and_read_result(spark, "segment_customers", data_dir, output_dir)


def funded_suppliers(
    spark: SparkSession, connection: dict[str, str], output_dir: str | None = None
) -> DataFrame:
    """Read well-funded suppliers in parallel from the database specified by the ``connection`` properties."""
    return _run_job_and_read_result(
        spark, "funded_suppliers", None, output_dir, connection
    )


def quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run data quality checks on the order tables and return the results, even if the checks fail the job."""
    base_dir = output_dir or scratch_folder(spark, "quality_gate")
    result = run_job(spark, load_job(spark, "quality_gate", data_dir, base_dir))
    if result.exit_code != CheckFailed.exit_code:
        result.check()
    return spark.read.parquet(f"{base_dir}/check_results")


def event_summary_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the daily event summary, simulating recovery: stop after one date range, resume, then rerun a range."""
    base_dir = output_dir or scratch_folder(spark, "event_summary")
    job = load_job(spark, "event_summary", data_dir, base_dir)
    date_ranges = _covering_ranges(read_table(spark, data_dir, "events"), "ts")
    with files.current_pass(spark, f"{base_dir}/_finished_ranges") as progress_dir:
        backfill(spark, job, date_ranges[:1], progress_dir).check()
        backfill(spark, job, date_ranges, progress_dir).check()
    run_job(spark, with_date_range(job, *date_ranges[1])).check()
    schema = "event_day DATE, event_type STRING, event_count BIGINT, user_count BIGINT, total_value DOUBLE"
    summary_df = spark.read.schema(schema).parquet(f"{base_dir}/event_summary")
    return summary_df.select(
        "event_day", "event_type", "event_count", "user_count", "total_value"
    )


def customer_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the customer snapshot incrementally by merging orders in batches."""
    base_dir = output_dir or scratch_folder(spark, "customer_snapshot")
    job = load_job(spark, "customer_snapshot", data_dir, base_dir)
    for date_range in _covering_ranges(
        read_table(spark, data_dir, "orders"), "o_orderdate"
    ):
        run_job(spark, with_date_range(job, *date_range)).check()
    return read_customer_snapshot(spark, base_dir)


def read_customer_snapshot(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Read the current version of the customer snapshot from its active slot."""
    active_slot = (
        spark.read.parquet(f"{warehouse_dir}/customer_snapshot_log")
        .agg(F.max_by("slot", "version"))
        .first()[0]
    )
    schema = """
        o_custkey BIGINT, c_name STRING, order_count BIGINT, total_spent DOUBLE,
        last_order STRUCT<o_orderkey BIGINT, o_orderstatus STRING>"""
    snapshot_df = spark.read.schema(schema).parquet(
        f"{warehouse_dir}/customer_snapshot/slot={active_slot}"
    )
    return snapshot_df.select(
        "o_custkey",
        "c_name",
        "order_count",
        "total_spent",
        F.col("last_order.o_orderkey").alias("last_order_key"),
        F.col("last_order.o_orderstatus").alias("last_status"),
    )


def load_order_text(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of delimited order lines and return the outcome of each loaded or quarantined line."""
    base_dir = output_dir or scratch_folder(spark, "order_text_load")
    job = load_job(spark, "order_text_load", None, base_dir)
    run_job(spark, job.override({"hivevar.source_dir": source_dir})).check()
    orders_reader = spark.read.schema(
        "o_orderkey BIGINT, o_custkey BIGINT, o_totalprice DOUBLE, order_date DATE"
    )
    quarantined_df = spark.read.schema("o_orderkey BIGINT, reason STRING").parquet(
        f"{base_dir}/quarantined_order_lines"
    )
    return (
        orders_reader.parquet(f"{base_dir}/loaded_orders")
        .select(
            "o_orderkey",
            F.lit("loaded").alias("outcome"),
            "o_custkey",
            "o_totalprice",
            "order_date",
        )
        .unionByName(
            quarantined_df.withColumnRenamed("reason", "outcome"),
            allowMissingColumns=True,
        )
    )


def large_orders_retry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a failure caused by a wrong table name, retry, and return the table row counts after each attempt."""
    base_dir = files.qualify_path(
        spark, output_dir or scratch_folder(spark, "large_orders")
    )
    job = load_job(spark, "large_orders", data_dir, base_dir)
    run_job(spark, job.override({"script": "large_orders_tables.sql"})).check()
    reports = []
    for attempt, orders_table in enumerate(["orders_not_loaded", "orders"]):
        result = run_job(
            spark, job.attempt(attempt).override({"hivevar.orders_table": orders_table})
        )
        counts_dir = f"{base_dir}/row_counts/attempt_{attempt}"
        run_job(
            spark,
            job.attempt(attempt).override(
                {"script": "large_orders_counts.sql", "output": counts_dir}
            ),
        ).check()
        reports.append(
            spark.read.parquet(counts_dir).select(
                F.lit(attempt).alias("attempt"),
                "*",
                F.lit(result.succeeded).alias("succeeded"),
                F.lit(result.failed_statement).cast("int").alias("failed_statement"),
            )
        )
    return reduce(DataFrame.union, reports)


def top_suppliers_flow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a SQL job to stage monthly volumes, then a transform job to rank each nation's suppliers."""
    base_dir = files.qualify_path(
        spark, output_dir or scratch_folder(spark, "top_suppliers")
    )
    staging_dir = f"{base_dir}/supplier_volumes"
    result_dir = f"{base_dir}/top_suppliers"
    job_overrides = {
        "supplier_volumes": {"output": staging_dir},
        "top_suppliers": {"input.volumes": staging_dir, "output": result_dir},
    }
    steps = {
        name: load_job(spark, name, data_dir, base_dir).override(props)
        for name, props in job_overrides.items()
    }
    with files.current_pass(spark, f"{base_dir}/_finished_jobs") as progress_dir:
        run_steps(spark, steps, progress_dir).check()
    return spark.read.parquet(result_dir)


def report_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored history reports in four formats, and read each export back."""
    base_dir = files.qualify_path(
        spark, output_dir or scratch_folder(spark, "report_export")
    )
    job = load_job(spark, "report_export", data_dir, base_dir)

    def export(file_format: str) -> DataFrame:
        path = f"{base_dir}/{file_format}"
        run_job(
            spark, job.override({"params.--outputformat": file_format, "output": path})
        ).check()
        df = read_export(spark, path, file_format, SCHEMAS["app_reports_raw"])
        return df.select(F.lit(file_format).alias("format"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(export, name) for name in EXPORT_FORMATS]),
    )


def supplier_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a table of line items per supplier and return flag from three concurrent jobs with separate identities."""
    base_dir = output_dir or scratch_folder(spark, "supplier_flags")
    job_names = (
        "supplier_flags_accepted",
        "supplier_flags_unreturned",
        "supplier_flags_returned",
    )
    for result in run_together(
        spark, [load_job(spark, name, data_dir, base_dir) for name in job_names]
    ):
        result.check()
    session = SqlSession(spark)
    session.use_warehouse(base_dir)
    return session.run(
        "SELECT flag, l_suppkey, line_count, quantity, written_by FROM supplier_flags"
    )


def customer_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a report script that continues on error, and return one row per output line or failed statement."""
    base_dir = files.qualify_path(
        spark, output_dir or scratch_folder(spark, "customer_reports")
    )
    overrides = {"output": "", "results.dir": f"{base_dir}/results"}
    result = run_job(
        spark,
        load_job(spark, "customer_reports", data_dir, base_dir).override(overrides),
    )
    if not result.failed_statements:
        result.check()
    succeeded = set(map(int, files.list_names(spark, f"{base_dir}/results"))) - set(
        result.failed_statements
    )
    outputs = {
        position: spark.read.text(f"{base_dir}/results/{position}")
        for position in succeeded
    }
    outputs |= {
        position: spark.sql("SELECT string(NULL) AS value")
        for position in result.failed_statements
    }
    reports = [
        df.select(F.lit(position), F.lit(position in succeeded), "value")
        for position, df in outputs.items()
    ]
    return reduce(DataFrame.union, reports).toDF("position", "succeeded", "line")


def order_backlog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate a calendar in a job with no inputs, then compute daily open orders in a job with three inputs."""
    base_dir = files.qualify_path(
        spark, output_dir or scratch_folder(spark, "order_backlog")
    )
    run_job(
        spark,
        load_job(spark, "calendar", None, base_dir).override(
            {"output": f"{base_dir}/calendar"}
        ),
    ).check()
    return _run_job_and_read_result(
        spark,
        "order_backlog",
        data_dir,
        base_dir,
        {"input.calendar": f"{base_dir}/calendar"},
    )


def register_landed_events(
    spark: SparkSession, landing_dir: str, warehouse_dir: str, with_values: bool
) -> None:
    """Register the ``event_day=`` directories in ``landing_dir`` as table partitions without moving the data.

    Call this after every delivery. Set ``with_values`` once the files include the ``value`` column.
    """
    overrides = {
        "hivevar.landing_dir": files.qualify_path(spark, landing_dir),
        "output": "",
    }
    for name in ["landed_events_declare", *["landed_events_widen"] * with_values]:
        run_job(
            spark, load_job(spark, name, None, warehouse_dir).override(overrides)
        ).check()


def landed_event_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Aggregate events and values by day and type from the table maintained by ``register_landed_events``."""
    return _run_job_and_read_result(spark, "landed_events_summary", None, warehouse_dir)


def _covering_ranges(df: DataFrame, time: str) -> list[tuple[date, date]]:
    """Return ``BATCHES`` consecutive date ranges of similar length that cover every date in the ``time`` column."""
    first, last = (
        (day or date.today()).toordinal()
        for day in df.agg(F.min(time), F.max(time)).first()
    )
    first = min(first, date.max.toordinal() + 1 - BATCHES)
    num_days = max(last + 1 - first, BATCHES)
    bounds = [first + num_days * index // BATCHES for index in range(BATCHES + 1)]
    return [
        (date.fromordinal(start), date.fromordinal(next_start - 1))
        for start, next_start in pairwise(bounds)
    ]


def _run_job_and_read_result(
    spark: SparkSession,
    name: str,
    data_dir: str | None,
    output_dir: str | None,
    launch: dict[str, str] | None = None,
) -> DataFrame:
    job = load_job(
        spark, name, data_dir, output_dir or scratch_folder(spark, name)
    ).override(launch or {})
    run_job(spark, job).check()
    return spark.read.parquet(job.get("output"))
