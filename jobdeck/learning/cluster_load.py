"""Forecast hourly application submissions per cluster."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobdeck.functions.times import (
    truncate_to_day,
    truncate_to_hour,
    interval,
    seconds_between,
)
from jobdeck.sources.scratch import materialize

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 168

# Exponential decay factor per week, and the weight of the seasonal prior in equivalent weeks of observations.
_WEEKLY_DECAY = 0.9
_SEASONALITY_PRIOR_WEEKS = 2.0


def forecast_last_week(apps: DataFrame) -> DataFrame:
    """Forecast the last seven complete days from earlier history, returning forecasts alongside actuals.

    Each forecast is the exponentially weighted mean of the same hour in previous weeks. A short history is noisy, so
    the mean is shrunk towards a per-cluster seasonal prior: the hour-of-day mean times a day-of-week factor.
    """
    hourly_counts = materialize(
        apps.select(
            "app_id", "cluster_id", truncate_to_hour("submitted_at").alias("hour_start")
        )
        .distinct()
        .groupBy("cluster_id", "hour_start")
        .agg(F.count("*").alias("apps"))
    )
    start_date = hourly_counts.agg(
        F.date_sub(truncate_to_day(F.max("hour_start")), 7)
    ).first()[0]
    week_start = F.lit(start_date).cast("timestamp_ntz")
    offset = (seconds_between(week_start, "hour_start") / 3600).cast("bigint")
    slot = F.col("slot")
    lag_weeks = -F.floor(offset / _HOURS_PER_WEEK)
    slot_counts = (
        hourly_counts.filter(offset < _HOURS_PER_WEEK)
        .groupBy("cluster_id", F.pmod(offset, F.lit(_HOURS_PER_WEEK)).alias("slot"))
        .agg(
            F.sum(F.when(offset >= 0, F.col("apps"))).alias("actual_apps"),
            F.sum(
                F.when(offset < 0, F.col("apps") * F.pow(_WEEKLY_DECAY, lag_weeks - 1))
            ).alias("weighted_apps"),
        )
    )
    # Hours with no submissions have no row, so derive the total weight from the length of the cluster's history.
    history_weeks = F.floor((slot - F.col("first_offset")) / _HOURS_PER_WEEK)
    slots = (
        hourly_counts.filter(offset < 0)
        .groupBy("cluster_id")
        .agg(F.min(offset).alias("first_offset"))
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1))))
        .withColumn(
            "weight", (1 - F.pow(_WEEKLY_DECAY, history_weeks)) / (1 - _WEEKLY_DECAY)
        )
        .join(slot_counts, ["cluster_id", "slot"], "left")
        .fillna(0, ["actual_apps", "weighted_apps"])
    )

    def weighted_mean(*partition_cols: Column) -> Column:
        window = Window.partitionBy("cluster_id", *partition_cols)
        return F.try_divide(
            F.sum("weighted_apps").over(window), F.sum("weight").over(window)
        )

    weekday_factor = F.coalesce(
        F.try_divide(weighted_mean(F.floor(slot / _HOURS_PER_DAY)), weighted_mean()),
        F.lit(1.0),
    )
    seasonal_prior = (
        F.zeroifnull(weighted_mean(F.pmod(slot, F.lit(_HOURS_PER_DAY))))
        * weekday_factor
    )
    return slots.select(
        "cluster_id",
        (week_start + interval("1 HOUR") * slot).alias("hour_start"),
        "actual_apps",
        (
            (F.col("weighted_apps") + seasonal_prior * _SEASONALITY_PRIOR_WEEKS)
            / (F.col("weight") + _SEASONALITY_PRIOR_WEEKS)
        ).alias("forecast_apps"),
    )
