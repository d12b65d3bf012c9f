"""Split a stored table into batches in arrival order, to rebuild incremental tables from history."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobdeck.sources.tables import read_table

REPLAY_BATCHES = 3

# The column that defines the arrival order of each table's rows.
ARRIVAL_COLUMNS = {
    "launcher_events": "received_at",
    "app_reports_raw": "fetched_at",
    "job_logs": "line_no",
}


def arrival_batches(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split the table into ``num_batches`` consecutive, non-overlapping batches of similar size."""
    df = read_table(spark, data_dir, table)
    arrival_col = ARRIVAL_COLUMNS[table]
    quantiles = F.percentile_approx(
        arrival_col, [index / num_batches for index in range(1, num_batches + 1)], 100
    )
    bounds = df.agg(quantiles.cast("array<string>")).first()[0] or [None] * num_batches
    above_bounds = [
        F.col(arrival_col) > F.lit(bound).cast(df.schema[arrival_col].dataType)
        for bound in bounds[:-1]
    ]
    return [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(
            [F.lit(True), *above_bounds, F.lit(False)]
        )
    ]
