"""Skew-resistant window calculations over groups of any size.

A standard window sends a whole group to one task. These operators split a skewed group into blocks, evaluate the
window within each block, and merge in the partial aggregates of the preceding or following blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from jobdeck.functions.values import ColumnOrName
from jobdeck.operators.skew import BLOCK, GROUP, Probe, min_block_rows
from jobdeck.sources.scratch import materialize


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results can be combined."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def total(value: ColumnOrName) -> MergeableAggregate:
    """Build a sum aggregate that returns 0 for an empty frame."""
    return MergeableAggregate(
        value,
        F.sum,
        lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    )


def count_agg(condition: Column | None = None) -> MergeableAggregate:
    """Build an aggregate that counts all rows, or only those matching ``condition``."""
    return total(F.lit(1) if condition is None else condition.cast("int"))


def min_agg(value: ColumnOrName) -> MergeableAggregate:
    """Build a min aggregate. Over following rows, a struct starting with the sort columns acts like ``lead``."""
    return MergeableAggregate(value, F.min, F.least)


def max_agg(value: ColumnOrName) -> MergeableAggregate:
    """Build a max aggregate. Over preceding rows, a struct starting with the sort columns acts like ``lag``."""
    return MergeableAggregate(value, F.max, F.greatest)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Mapping[str, MergeableAggregate] | None = None,
    after: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add one column per aggregate, computed over the group's rows strictly ``before`` or ``after`` each row.

    The ``order_by`` columns must be non-null. ``df`` is read several times, so materialize it if it is expensive.
    """
    agg_specs = [(name, agg, F.asc) for name, agg in (before or {}).items()]
    agg_specs += [(name, agg, F.desc) for name, agg in (after or {}).items()]

    boundaries = Probe.of(df).cuts(keys, order_by)
    if boundaries is None:
        partition_by, partials = keys, {name: F.lit(None) for name, _, _ in agg_specs}
        with_blocks = df
    else:
        partition_by, partials = [*keys, BLOCK], {
            name: F.col(name) for name, _, _ in agg_specs
        }
        with_blocks = boundaries.assign(df)
        cross_block_aggs = {
            name: agg.aggregate(name).over(_preceding_window([GROUP], [BLOCK], sort_fn))
            for name, agg, sort_fn in agg_specs
        }
        block_partials = (
            with_blocks.filter(F.col(GROUP).isNotNull())
            .groupBy(GROUP, BLOCK)
            .agg(*[agg.aggregate(agg.value).alias(name) for name, agg, _ in agg_specs])
            .withColumns(cross_block_aggs)
        )
        # Safe to broadcast: one row per block of a skewed group, and the number of blocks is bounded.
        with_blocks = with_blocks.join(
            F.broadcast(block_partials), [GROUP, BLOCK], "left"
        )

    result_cols = [
        agg.combine(
            partials[name],
            agg.aggregate(agg.value).over(
                _preceding_window(partition_by, order_by, sort_fn)
            ),
        ).alias(name)
        for name, agg, sort_fn in agg_specs
    ]
    return with_blocks.select(*df.columns, *result_cols)


def add_trailing_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    lookback: int,
) -> DataFrame:
    """Add ``recent``, an array of ``value_col`` from up to ``lookback`` preceding rows in the same group."""
    block_rows = max(min_block_rows(df.sparkSession), lookback)
    source_block = F.floor(F.col("_place") / block_rows)
    # Replicate the last rows of each block into the next one, whose first rows need them in their window frame.
    target_blocks = F.sequence(
        source_block, F.floor((F.col("_place") + lookback) / block_rows)
    )
    window = (
        Window.partitionBy(*keys, BLOCK).orderBy("_place").rowsBetween(-lookback, -1)
    )
    return (
        running(df, keys, order_by, before={"_place": count_agg()})
        .withColumn(BLOCK, F.explode(target_blocks))
        .withColumn("recent", F.collect_list(value_col).over(window))
        .filter(F.col(BLOCK) == source_block)
        .drop("_place", BLOCK)
    )


def find_consecutive_ranges(
    df: DataFrame, keys: Sequence[str], index_col: str
) -> DataFrame:
    """Return the ``start`` and ``length`` of each maximal range of consecutive ``index_col`` values per group.

    Indexes must be non-negative. They are first packed into 64-bit masks, which deduplicates them and shrinks the data
    before the shuffle. A segment that borders no other mask is a complete range and is not shuffled again. The other
    segments are merged within blocks, and only those on a block boundary are merged a second time. The result is
    materialized, so it is cheap to reuse.
    """
    bits = F.lit(list(range(64)))
    mask = F.col("_mask")
    start = F.col("start")

    def find_set_bits(word: Column) -> Column:
        return F.filter(bits, lambda bit: F.bit_get(word, bit) == 1)

    def merge_adjacent(segments: DataFrame, block: Column) -> DataFrame:
        # Gaps and islands: within a range, a segment's start minus the total preceding length is constant.
        offset = start - F.zeroifnull(
            F.sum("length").over(_preceding_window([*keys, BLOCK], ["start"], F.asc))
        )
        return (
            segments.withColumn(BLOCK, block)
            .withColumn("_offset", offset)
            .groupBy(*keys, BLOCK, "_offset")
            .agg(F.min("start").alias("start"), F.sum("length").alias("length"))
        )

    start_bits = find_set_bits(
        mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))
    ).alias("_first")
    end_bits = find_set_bits(
        mask.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(mask, 1)))
    ).alias("_last")
    segments = materialize(
        df.groupBy(*keys, F.shiftright(index_col, 6).alias("_word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, int({index_col} & 63))")).alias("_mask"))
        .select(*keys, "_word", F.inline(F.arrays_zip(start_bits, end_bits)))
        .select(
            *keys,
            F.expr("_word * 64 + _first AS start"),
            F.expr("_last - _first + 1 AS length"),
        )
    )
    end = start + F.col("length")
    block_width = F.lit(64 * min_block_rows(df.sparkSession))
    is_complete = ((start == 0) | (start % 64 != 0)) & (end % 64 != 0)
    is_interior = (F.pmod(start, block_width) != 0) & (F.pmod(end, block_width) != 0)
    merged = merge_adjacent(
        merge_adjacent(segments.filter(~is_complete), F.floor(start / block_width)),
        F.when(is_interior, start),
    )
    return segments.filter(is_complete).union(
        materialize(merged.select(segments.columns))
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    version_id: str,
) -> DataFrame:
    """Add the latest ``version_id`` effective at or before ``at``, ordered by ``(since, version_id)``.

    Rows without a matching version are dropped. Both sides are unioned into one timeline, so the cost per key is the
    sum of its row and version counts rather than their product. The join keys of ``versions`` must be non-null.
    """
    version_events = versions.select(
        *keys, F.col(since).alias(at), F.struct(since, version_id).alias("_version")
    )
    timeline = df.unionByName(version_events, allowMissingColumns=True).withColumns(
        {"_is_row": F.isnull("_version"), "_tie": F.xxhash64(*df.columns)}
    )
    return (
        running(
            timeline,
            keys,
            [at, "_is_row", "_tie"],
            before={"_latest": max_agg("_version")},
        )
        .filter(F.col("_is_row") & F.col("_latest").isNotNull())
        .select(*df.columns, F.col("_latest")[version_id].alias(version_id))
    )


def _preceding_window(
    partition_by: Sequence[str],
    order_by: Sequence[str],
    sort_fn: Callable[[str], Column],
) -> WindowSpec:
    # Spark evaluates an unbounded preceding frame in linear time, but an unbounded following frame in quadratic time,
    # so following rows are aggregated by reversing the sort order.
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*map(sort_fn, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
