"""Example user transforms. Each takes a DataFrame or session, the job arguments as strings, then named inputs."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def segment_customers(
    customer: DataFrame,
    segment: str,
    min_balance: str,
    *,
    nation: DataFrame,
    region: DataFrame
) -> DataFrame:
    """Return the customers in ``segment`` with at least ``min_balance``, enriched with nation and region names."""
    nation_region_df = nation.join(
        region, F.col("n_regionkey") == F.col("r_regionkey"), "left"
    )
    return (
        customer.filter(
            (F.col("c_mktsegment") == segment)
            & (F.col("c_acctbal") >= float(min_balance))
        )
        .join(nation_region_df, F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .select("c_custkey", "c_name", "c_acctbal", "n_name", "r_name")
    )


def top_suppliers(
    volumes: DataFrame, top_n: str, *, supplier: DataFrame, nation: DataFrame
) -> DataFrame:
    """Return the ``top_n`` suppliers by volume per nation and month, breaking ties by lowest supplier key."""
    # Spark applies the row_number limit in each task before the shuffle, so no task receives all of a nation's rows.
    rank_window = Window.partitionBy("n_name", "ship_month").orderBy(
        F.desc("quantity"), "s_suppkey"
    )
    supplier_nation_df = supplier.join(
        nation, F.col("s_nationkey") == F.col("n_nationkey")
    )
    return (
        volumes.join(supplier_nation_df, F.col("l_suppkey") == F.col("s_suppkey"))
        .select(
            "n_name",
            "ship_month",
            F.row_number().over(rank_window).alias("place"),
            "s_suppkey",
            "quantity",
        )
        .filter(F.col("place") <= int(top_n))
    )


def calendar(spark: SparkSession, first_day: str, last_day: str) -> DataFrame:
    """Generate one row per ``day`` from ``first_day`` to ``last_day``, inclusive."""
    first = date.fromisoformat(first_day)
    last = date.fromisoformat(last_day)
    return spark.range((last - first).days + 1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("day")
    )


def order_backlog(
    spark: SparkSession, *, calendar: DataFrame, orders: DataFrame, lineitem: DataFrame
) -> DataFrame:
    """Count newly placed orders and open (not fully shipped) orders per calendar day and priority.

    The backlog is a running sum of deltas: +1 when an order is placed and -1 when its last line item ships. The cost
    is therefore independent of how long orders stay open, and each priority's window holds at most one row per day.
    """
    last_ship_date = F.when(
        F.count("*") == F.count("l_shipdate"), F.max("l_shipdate").cast("date")
    )
    shipments_df = lineitem.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        last_ship_date.alias("shipped")
    )
    first_day, last_day = (
        F.lit(day).cast("date")
        for day in calendar.agg(F.min("day"), F.max("day")).first()
    )
    order_date = F.col("o_orderdate").cast("date")

    def build_delta(day: Column, placed_count: int, delta: int) -> Column:
        return F.struct(
            day.alias("since"),
            F.lit(placed_count).alias("placements"),
            F.lit(delta).alias("step"),
        )

    close_date = F.when(F.isnotnull("shipped"), F.greatest("shipped", order_date))
    deltas = F.array(
        build_delta(first_day, 0, 0),
        build_delta(order_date, 1, 1),
        build_delta(close_date, 0, -1),
    )
    priority_window = Window.partitionBy("o_orderpriority").orderBy("since")
    return (
        orders.filter(order_date.isNotNull())
        .join(shipments_df, "o_orderkey", "left")
        .select("o_orderpriority", F.inline(deltas))
        .filter(F.col("since") <= last_day)
        .groupBy("o_orderpriority", "since")
        .agg(F.sum("placements").alias("placements"), F.sum("step").alias("step"))
        .withColumn("open_orders", F.sum("step").over(priority_window))
        .withColumn(
            "until", F.coalesce(F.lead("since").over(priority_window) - 1, last_day)
        )
        .filter(F.col("since") >= first_day)
        .withColumn("day", F.explode(F.sequence("since", "until")))
        .withColumn(
            "placed_orders",
            F.when(F.col("day") == F.col("since"), F.col("placements")).otherwise(0),
        )
        .join(calendar, "day", "semi")
        .select("day", "o_orderpriority", "placed_orders", "open_orders")
    )
