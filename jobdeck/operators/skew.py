"""Detect skewed groups that are too large for one task, and split them.

A sample of bounded size determines the split points. It only affects partitioning: every row is processed, and the
result does not depend on the split points. Sampling reads the key columns twice, so an input that is expensive to
compute should be materialized first.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from jobdeck.sources.scratch import materialize

MIN_BLOCK_ROWS_SETTING = "spark.jobdeck.skew.minBlockRows"
TASK_BYTES_SETTING = "spark.jobdeck.shuffle.taskBytes"

GROUP = "_hot_group"
BLOCK = "_block"
COPIES = "_copies"

# Non-key columns of a digest: random sampling value, row count and size in bytes.
_LOT = "_digest_lot"
_ROWS = "_digest_rows"
_BYTES = "_digest_bytes"

_DEFAULT_MIN_BLOCK_ROWS = 25_000
_DEFAULT_TASK_BYTES = 32 << 20
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 16

# Bounds the broadcast and per-block helper tables, which have at most a few rows per block regardless of input size.
_MAX_BLOCKS = 8192


@dataclass(frozen=True)
class BlockBoundaries:
    """The ordered sort key values at which a new block begins, for each skewed group."""

    table: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    most_per_group: int

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``GROUP`` (null for non-skewed groups) and ``BLOCK`` (increasing with the sort order within a group)."""
        sort_key = _position(self.order)
        rows = _join_hot_groups(rows, self.table, self.keys).withColumn(BLOCK, F.lit(0))
        # Binary search, unrolled so that it stays within whole-stage codegen.
        for bit in reversed(range(self.most_per_group.bit_length())):
            candidate_block = F.col(BLOCK) + (1 << bit)
            reached_boundary = F.try_element_at("_cuts", candidate_block) <= sort_key
            rows = rows.withColumn(
                BLOCK, F.when(reached_boundary, candidate_block).otherwise(F.col(BLOCK))
            )
        return rows.drop("_cuts")


def min_block_rows(spark: SparkSession) -> int:
    """Return the row count below which a group is not worth splitting."""
    return int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(_DEFAULT_MIN_BLOCK_ROWS)))


def profile_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a digest of ``rows`` in a single scan, for use by ``measure_bytes`` and a ``Probe`` on ``keys``.

    Each row gets a random sampling value. The few rows eligible for sampling retain that value and their keys, and
    the rest are aggregated into one row.
    """
    is_sample_candidate = F.col(_LOT) < _SAMPLES_PER_BLOCK / min_block_rows(
        rows.sparkSession
    )
    group_cols = [
        F.when(is_sample_candidate, F.col(name)).alias(name)
        for name in dict.fromkeys([*keys, _LOT])
    ]
    totals = [F.count("*").alias(_ROWS), F.sum(_row_bytes(rows)).alias(_BYTES)]
    return materialize(
        rows.withColumn(_LOT, F.rand(seed=1)).groupBy(*group_cols).agg(*totals)
    )


def profile_sizes_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Build a digest for ``measure_bytes`` with one row per ``key``, joinable without shuffling text payloads."""
    return materialize(rows.groupBy(key).agg(F.sum(_row_bytes(rows)).alias(_BYTES)))


def measure_bytes(rows: DataFrame, times: str | None = None) -> int:
    """Estimate the uncompressed size of ``rows``, or of the original data if ``rows`` is a digest.

    ``times`` optionally names a column by which each row's size is multiplied.
    """
    row_bytes = F.col(_BYTES) if _BYTES in rows.columns else _row_bytes(rows)
    return (
        rows.agg(F.sum(row_bytes * F.col(times) if times else row_bytes)).first()[0]
        or 0
    )


def task_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of tasks needed to sort or group ``size_bytes`` of data while keeping task size bounded.

    Adaptive query execution only coalesces partitions, based on compressed size, which is a poor proxy for memory use.
    """
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    return max(spark.sparkContext.defaultParallelism, size_bytes // task_bytes + 1)


@dataclass(frozen=True)
class Probe:
    """A uniform ``sample`` of ``rows`` for detecting skew, where ``per_block`` sampled rows represent one block.

    ``sample`` is None if the input needs only one block.
    """

    rows: DataFrame
    sample: DataFrame | None = None
    per_block: int = 0

    @classmethod
    def of(
        cls, rows: DataFrame, tasks: int = 0, digest: DataFrame | None = None
    ) -> "Probe":
        """Sample ``rows``. Passing a ``digest`` avoids scanning them, but limits the sample to its key columns."""
        row_count = (
            rows.count()
            if digest is None
            else digest.agg(F.zeroifnull(F.sum(_ROWS))).first()[0]
        )
        num_blocks = _block_count(rows.sparkSession, row_count, tasks)
        if num_blocks < 2:
            return cls(rows)
        samples_per_block = min(_SAMPLES_PER_BLOCK, row_count // num_blocks)
        sample_size = num_blocks * samples_per_block
        fraction = sample_size / row_count
        sampled = (
            rows.sample(fraction, seed=1)
            if digest is None
            else digest.filter(F.col(_LOT) < fraction)
        )
        return cls(rows, sampled.limit(2 * sample_size), samples_per_block)

    def cuts(
        self,
        keys: Sequence[str],
        order_by: Sequence[str],
        allowed: Column | None = None,
    ) -> BlockBoundaries | None:
        """Choose block boundaries for skewed groups among the ``allowed`` rows. Return None if no group is skewed."""
        if self.sample is None:
            return None
        sort_keys = F.sort_array(F.collect_list(_position(order_by)))
        boundaries = F.filter(
            sort_keys,
            lambda _, index: (index > 0) & (F.pmod(index, F.lit(self.per_block)) == 0),
        )
        # Checkpoint the sample and the group ids so that every later or retried task sees the same boundaries.
        boundary_table = materialize(
            (self.sample if allowed is None else self.sample.filter(allowed))
            .groupBy(*keys)
            .agg(boundaries.alias("_cuts"))
            .filter(F.size("_cuts") > 0)
            .withColumn(GROUP, F.monotonically_increasing_id())
        )
        max_per_group = boundary_table.agg(F.max(F.size("_cuts"))).first()[0]
        return (
            BlockBoundaries(boundary_table, keys, order_by, max_per_group)
            if max_per_group
            else None
        )

    def hot_keys(self, keys: Sequence[str]) -> DataFrame:
        """Return the keys with more than one block of rows, with each key's number of salt buckets in ``_ways``."""
        num_buckets = F.ceil(F.count("*") / self.per_block)
        return (
            self.sample.groupBy(*keys)
            .agg(num_buckets.alias("_ways"))
            .filter("_ways > 1")
        )

    def hot_pieces(self, keys: Sequence[str]) -> DataFrame:
        """Return ``hot_keys`` with more salt buckets, since smaller buckets balance better under hash partitioning."""
        return self.hot_keys(keys).withColumn(
            "_ways", F.col("_ways") * _BLOCKS_PER_TASK
        )

    def has_hot_keys(self, keys: Sequence[str]) -> bool:
        return self.sample is not None and not self.hot_keys(keys).isEmpty()

    def without_hot_copies(self, keys: Sequence[str]) -> DataFrame:
        """Deduplicate only if there are hot keys, avoiding a shuffle otherwise. For steps that ignore duplicates."""
        return self.rows.distinct() if self.has_hot_keys(keys) else self.rows


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    tasks: int = 0,
) -> DataFrame:
    """Perform an inner or left equi-join that handles hot keys in ``rows``.

    The lookup is broadcast if its measured size is small enough. Otherwise the hot keys are salted with a hash of
    ``spread_by``, and only their lookup rows are replicated. If given, ``tasks`` sets that shuffle's partition count.
    """
    probe = Probe.of(rows, tasks)
    if probe.sample is not None and fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return _salted_join(probe, lookup, keys, how, spread_by, tasks)


def colocating_join(
    rows: DataFrame, lookup: DataFrame, key: str, told_apart_by: str
) -> DataFrame:
    """Perform a left join whose single shuffle also co-locates duplicate rows, in partitions of bounded size.

    A hot key is split into ``BLOCK``s, and a grouping that includes ``key`` and ``BLOCK`` needs no further shuffle.
    Each row represents ``COPIES`` input rows: 1, unless duplicates would overload a task and are pre-aggregated.
    """
    digest = profile_rows(rows, [key, told_apart_by])
    tasks = task_count(rows.sparkSession, measure_bytes(digest))
    probe = Probe.of(rows, tasks, digest)
    if probe.has_hot_keys([key, told_apart_by]):
        with_counts = rows.groupBy(*rows.columns).agg(F.count("*").alias(COPIES))
    else:
        with_counts = rows.withColumn(COPIES, F.lit(1).cast("bigint"))
    if probe.sample is None:
        return (
            with_counts.repartition(tasks, key)
            .join(lookup, key, "left")
            .withColumn(BLOCK, F.lit(0))
        )
    hot_keys = materialize(probe.hot_pieces([key]))
    block_id = F.when(
        F.isnotnull("_ways"), F.pmod(F.xxhash64(*rows.columns), "_ways")
    ).otherwise(0)
    salted = (
        _join_hot_groups(with_counts, hot_keys, [key])
        .withColumn(BLOCK, block_id)
        .drop("_ways")
    )
    if fits_broadcast(lookup):
        return salted.join(F.broadcast(lookup), key, "left").repartition(
            tasks, key, BLOCK
        )
    all_block_ids = F.explode(F.sequence(F.lit(0), F.coalesce("_ways", F.lit(1)) - 1))
    replicated = (
        _join_hot_groups(lookup, hot_keys, [key])
        .withColumn(BLOCK, all_block_ids)
        .drop("_ways")
    )
    left, right = (side.repartition(tasks, key, BLOCK) for side in (salted, replicated))
    return left.join(right.hint("merge"), [key, BLOCK], "left")


def expand_copies(rows: DataFrame) -> DataFrame:
    """Replicate each row ``COPIES`` times, splitting very large counts across several tasks."""
    spark = rows.sparkSession
    block_rows = F.lit(min_block_rows(spark))
    copies = F.col(COPIES)
    blocks = (
        rows.filter(copies > block_rows)
        .withColumn(COPIES, F.explode(F.sequence(copies, F.lit(1), -block_rows)))
        .withColumn(COPIES, F.least(copies, block_rows))
        .repartition(spark.sparkContext.defaultParallelism)
    )
    copy_index = F.explode(F.sequence(F.lit(1), copies))
    return (
        rows.filter(copies <= block_rows)
        .union(blocks)
        .withColumn(COPIES, copy_index)
        .drop(COPIES)
    )


def fan_out_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join that handles skew on both sides.

    The output rows per key are counted first. If they exceed one block, the key's larger side is salted across
    several tasks and its smaller side is replicated to each.
    """
    tagged = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    counts = [
        F.count_if("_is_left").alias("_left"),
        F.count_if(~F.col("_is_left")).alias("_right"),
    ]
    pair_count = F.col("_left").cast("double") * F.col("_right")
    key_stats = materialize(
        tagged.groupBy(*keys).agg(*counts).withColumn("_pairs", pair_count)
    )
    total_pairs = key_stats.agg(F.sum("_pairs")).first()[0] or 0
    num_blocks = _block_count(left.sparkSession, int(total_pairs))
    if num_blocks < 2:
        return left.join(right, list(keys))
    # Salt buckets are hash partitioned, so make them smaller than a block to balance the load across tasks.
    num_buckets = F.ceil(
        F.col("_pairs") * (_BLOCKS_PER_TASK * num_blocks / total_pairs)
    ).alias("_ways")
    hot_keys = key_stats.filter(F.col("_pairs") > total_pairs / num_blocks).select(
        *keys, num_buckets, F.expr("_left >= _right AS _deals_left")
    )

    def add_salt(side: DataFrame, is_larger_side: Column) -> DataFrame:
        hash_salt = F.array(F.pmod(F.xxhash64(*side.columns), F.col("_ways")))
        salts = F.when(is_larger_side, hash_salt).otherwise(
            F.sequence(F.lit(0), F.coalesce("_ways", F.lit(1)) - 1)
        )
        return _join_hot_groups(side, hot_keys, keys).select(
            *side.columns, F.explode(salts).alias("_salt")
        )

    is_left_larger = F.col("_deals_left")
    return (
        add_salt(left, is_left_larger)
        .join(add_salt(right, ~is_left_larger).hint("merge"), [*keys, "_salt"])
        .drop("_salt")
    )


def semi_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in ``lookup``, shuffling only if the keys are too large to broadcast."""
    keys = lookup.select(key)
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), key, "semi")
    return rows.join(materialize(keys.distinct()).hint("merge"), key, "semi")


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the measured size of ``rows`` is within the session's broadcast threshold.

    Spark's estimate for a filtered, joined or aggregated input can be far off, and by the time adaptive query
    execution has runtime statistics it has already shuffled the other side.
    """
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return threshold > 0 and measure_bytes(rows) <= threshold


def optional_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str = "run_id"
) -> DataFrame:
    """Left-join two expensive inputs, computing each only once. Hot keys, including the null key, are salted."""
    joined = _salted_join(
        Probe.of(materialize(rows)), lookup, [key], "left", spread_by, finely=True
    )
    return joined.select(
        *rows.columns, *[column for column in lookup.columns if column != key]
    )


def _row_bytes(rows: DataFrame) -> Column:
    fixed_width_types = (NumericType, BooleanType, DateType, TimestampNTZType)
    string_cols = [
        F.col(field.name).cast("string")
        for field in rows.schema
        if not isinstance(field.dataType, fixed_width_types)
    ]
    return F.octet_length(F.concat_ws("", *string_cols)) + 8 * len(rows.columns)


def _position(order_by: Sequence[str]) -> Column:
    return F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])


def _block_count(spark: SparkSession, rows: int, tasks: int = 0) -> int:
    tasks = max(
        tasks,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(_BLOCKS_PER_TASK * tasks, _MAX_BLOCKS, rows // min_block_rows(spark))


def _salted_join(
    probe: Probe,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    tasks: int = 0,
    finely: bool = False,
) -> DataFrame:
    if probe.sample is None:
        return probe.rows.join(lookup, list(keys), how)
    hot_keys = materialize(probe.hot_pieces(keys) if finely else probe.hot_keys(keys))
    num_buckets = F.coalesce("_ways", F.lit(1))
    # Hashing the partition id also spreads exact duplicates. Unlike a random salt, it is stable across task retries.
    salt = F.pmod(F.xxhash64(spread_by, F.spark_partition_id()), num_buckets)
    salted = _join_hot_groups(probe.rows, hot_keys, keys).withColumn("_salt", salt)
    replicated = _join_hot_groups(lookup, hot_keys, keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    if tasks:
        salted, replicated = (
            side.drop("_ways").repartition(tasks, *keys, "_salt")
            for side in (salted, replicated)
        )
    return (
        salted.drop("_ways")
        .join(replicated.drop("_ways").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _join_hot_groups(
    rows: DataFrame, hot_groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast the bounded ``hot_groups`` table and left-join it using null-safe key equality."""
    key_aliases = {key: f"_hot_key_{index}" for index, key in enumerate(keys)}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        F.broadcast(hot_groups.withColumnsRenamed(key_aliases)), join_condition, "left"
    ).drop(*key_aliases.values())
