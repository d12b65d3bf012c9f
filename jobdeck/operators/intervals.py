"""Interval operators whose cost does not grow with the number of overlapping pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobdeck.functions.times import epoch_seconds
from jobdeck.operators.ordered import running, count_agg, total
from jobdeck.operators.skew import spread_join
from jobdeck.sources.scratch import materialize

# Keys with at most this many intervals use a direct range join; larger keys use dyadic decomposition.
DIRECT_JOIN_INTERVALS = 64


def overlaps(
    intervals: DataFrame, keys: Sequence[str], id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Compute the number and total duration of overlaps for each non-empty, half-open interval within its group.

    Returns ``id_col``, ``overlap_count`` and ``overlap_seconds``. A single sweep-line pass over the endpoints tracks
    how many intervals have opened and closed, and the integral of the open count over time; both results are
    differences of these running values between an interval's start and end.
    """
    closing, opening = -1, 1
    endpoints = F.array(
        F.struct(epoch_seconds(start_col).alias("at"), F.lit(opening).alias("change")),
        F.struct(epoch_seconds(end_col).alias("at"), F.lit(closing).alias("change")),
    )
    event_time, change = F.col("at"), F.col("change")
    running_totals = running(
        intervals.select(*keys, id_col, F.inline(endpoints)),
        keys,
        ["at", "change", id_col],
        before={
            "opened": count_agg(change == opening),
            "closed": count_agg(change == closing),
            "moment": total(change * event_time),
        },
    )
    overlap_integral = event_time * (F.col("opened") - F.col("closed") - 1) - F.col(
        "moment"
    )
    return running_totals.groupBy(id_col).agg(
        F.sum(
            F.when(change == closing, F.col("opened") - 1).otherwise(-F.col("closed"))
        ).alias("overlap_count"),
        F.sum(
            F.when(change == closing, overlap_integral).otherwise(-overlap_integral)
        ).alias("overlap_seconds"),
    )


def find_covering_intervals(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each point covered by intervals with the same key, return their count and the one that started last.

    ``points`` has ``point_id`` and ``at``; ``intervals`` has ``interval_id``, ``start`` and ``end``. Both bounds are
    inclusive and a null end is unbounded. Returns ``point_id``, ``interval_count`` and ``interval_id``, with ties
    broken by the highest id.
    """
    intervals = intervals.dropna(subset=list(keys)).filter(
        "end IS NULL OR end >= start"
    )
    intervals = intervals.withColumn("recency", F.struct("start", "interval_id"))
    hot_keys = materialize(
        intervals.groupBy(*keys)
        .count()
        .filter(F.col("count") > DIRECT_JOIN_INTERVALS)
        .drop("count")
    )

    def filter_by_hot_keys(how: str) -> tuple[DataFrame, DataFrame]:
        return points.join(hot_keys, list(keys), how), intervals.join(
            hot_keys, list(keys), how
        )

    if hot_keys.isEmpty():
        matches = _match_by_range_join(points, intervals, keys)
    else:
        matches = _match_by_range_join(*filter_by_hot_keys("anti"), keys).unionByName(
            _match_by_dyadic_cells(*filter_by_hot_keys("semi"), keys)
        )
    return matches.groupBy("point_id").agg(
        F.sum("intervals").alias("interval_count"),
        F.max("recency")["interval_id"].alias("interval_id"),
    )


def _match_by_range_join(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        spread_join(points, intervals, keys, "inner", spread_by="point_id")
        .filter("start <= at AND (end IS NULL OR at <= end)")
        .select("point_id", F.lit(1).alias("intervals"), "recency")
    )


def _match_by_dyadic_cells(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Match points to their covering intervals using dyadic decomposition.

    Each key's points are indexed in time order, which turns an interval into an index range. Each range is split into
    a logarithmic number of aligned cells whose widths are powers of two. Intervals are aggregated per cell, and each
    point is joined to the cell that contains it at every level.
    """
    start_event, point_event, end_event = 0, 1, 2
    endpoints = F.array(
        F.struct(F.col("start").alias("at"), F.lit(start_event).alias("side")),
        F.struct(F.col("end").alias("at"), F.lit(end_event).alias("side")),
    )
    timeline = (
        intervals.select(*keys, "recency", F.inline(endpoints))
        .unionByName(
            points.select(*keys, "point_id", "at", F.lit(point_event).alias("side")),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                "endless": F.isnull("at"),
                "at": F.coalesce("at", "recency.start"),
                "tie": F.xxhash64("recency", "point_id"),
            }
        )
    )
    is_point = F.col("side") == point_event
    indexed = materialize(
        running(
            materialize(timeline),
            keys,
            ["endless", "at", "side", "tie"],
            before={"place": count_agg(is_point)},
        )
    )
    ranges = materialize(
        indexed.filter(~is_point)
        .groupBy(*keys, "recency")
        .agg(F.min("place").alias("low"), F.max("place").alias("high"))
        .filter("low < high")
    )
    levels = range(
        (ranges.agg(F.max(F.col("high") - F.col("low"))).first()[0] or 1).bit_length()
    )
    range_cells = F.array_compact(
        F.array(*[cell for level in levels for cell in _boundary_cells(level)])
    )
    cell_stats = (
        ranges.select(*keys, "recency", F.inline(range_cells))
        .groupBy(*keys, "level", "cell")
        .agg(F.count("*").alias("intervals"), F.max("recency").alias("recency"))
    )
    containing_cells = F.array(
        *[_cell(level, F.shiftright("place", level)) for level in levels]
    )
    point_cells = indexed.filter(is_point).select(
        *keys, "point_id", F.inline(containing_cells)
    )
    matches = spread_join(
        point_cells, cell_stats, [*keys, "level", "cell"], "inner", spread_by="point_id"
    )
    return matches.select("point_id", "intervals", "recency")


def _boundary_cells(level: int) -> list[Column]:
    """Return the cells of width ``2**level`` that are contained in ``[low, high)`` but whose parent cell is not."""
    first = F.shiftright(F.col("low") + ((1 << level) - 1), level)
    last = F.shiftright("high", level) - 1
    return [
        F.when((first <= last) & (first.bitwiseAND(1) == 1), _cell(level, first)),
        F.when((first <= last) & (last.bitwiseAND(1) == 0), _cell(level, last)),
    ]


def _cell(level: int, index: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), index.alias("cell"))
