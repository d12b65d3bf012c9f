"""Partitioned Parquet tables that ingest numbered batches exactly once, assuming a single writer at a time.

A batch reads and writes only the affected partitions, whose size does not grow as history accumulates.
"""

import json
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobdeck.functions.times import truncate_to_day
from jobdeck.sources import files
from jobdeck.sources.scratch import materialize
from jobdeck.sources.tables import append_rows, replace_partitions, replace_table

BUCKET_BYTES_SETTING = "spark.jobdeck.merge.bucketBytes"

_DEFAULT_BUCKET_BYTES = 1 << 20


def bucket_by_run() -> Column:
    """Return a bucket key that co-locates adjacent run IDs, so that a batch of active runs affects few buckets."""
    return F.shiftright("run_id", 8)


def bucket_by_app() -> Column:
    """Return a bucket key that co-locates adjacent application IDs, which end in a sequence number."""
    return F.regexp_replace("app_id", r"\d{1,2}\z", "")


class _PartitionedParquet:
    """A Parquet table stored in Hive-style ``column=value`` partition directories under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def _read(self, partition_dirs: Iterable[str]) -> DataFrame:
        """Read the given partition directories or glob patterns without listing any other directory."""
        if paths := [
            f"{self.path}/{partition_dir}" for partition_dir in sorted(partition_dirs)
        ]:
            reader = self.spark.read.schema(self.schema).option("basePath", self.path)
            return reader.parquet(*paths).select(self.schema.names)
        null_exprs = [
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
            for column in self.schema
        ]
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def _read_matching(self, pattern: str) -> DataFrame:
        return self._read(
            [pattern] if files.glob_exists(self.spark, f"{self.path}/{pattern}") else []
        )


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one version of a merge table, including each partition's active slot and size."""

    version: int = 0
    next_batch: int = 0
    buckets: int = 1
    slots: dict[str, int] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)


class MergeTable(_PartitionedParquet):
    """A table with one row per key that supports batch upserts.

    ``combine`` reduces existing and new rows to one per key, and rows that then fail the ``keep`` predicate are deleted.
    The table is partitioned by its last column, or into hash buckets of ``bucket_by``, with more added as it grows.

    Each partition is double-buffered in two slots. A merge writes the inactive slots and then commits a new manifest,
    so rows are written once, the change is atomic for readers, and an interrupted merge needs no recovery.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        bucket_by: Column | None = None,
        keep: Column | None = None,
    ):
        super().__init__(spark, path, schema)
        self._combine = combine
        self._bucket_by = bucket_by
        self._keep = F.lit(True) if keep is None else keep
        self._partition = self.schema.names[-1] if bucket_by is None else "bucket"

    def next_batch(self) -> int:
        """Return the number of the next batch to merge."""
        return self._manifest().next_batch

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return a snapshot of the table or the given partitions. It remains readable during the next merge."""
        manifest = self._manifest()
        return self._read_live(
            manifest, manifest.slots if partitions is None else partitions
        )

    def lookup(self, keys_df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` appears in ``keys_df``, scanning only the partitions that can contain them."""
        manifest = self._manifest()
        partitions = (
            manifest.slots
            if len(manifest.slots) < 2
            else _collect_partition_values(keys_df, self._partition_of(manifest))
        )
        return self._read_live(manifest, partitions).join(
            keys_df.select(key).distinct(), key, "semi"
        )

    def merge(self, updates_df: DataFrame, batch: int | None = None) -> None:
        """Upsert ``updates_df``, which is evaluated twice. The call is idempotent if a ``batch`` number is given."""
        commit = self.stage(updates_df, batch)
        commit()

    def stage(
        self, updates_df: DataFrame, batch: int | None = None
    ) -> Callable[[], None]:
        """Write the merged rows and return a commit callback. The table is unchanged until it is called.

        This lets tables be written concurrently even when they must be committed in a fixed order.
        """
        manifest = self._manifest()
        if batch is not None:
            if batch < manifest.next_batch:
                return lambda: None
            manifest = replace(manifest, next_batch=batch + 1)
        partitions = _collect_partition_values(updates_df, self._partition_of(manifest))
        merged_df = self._combine(
            self._read_live(manifest, partitions).unionByName(
                updates_df, allowMissingColumns=True
            )
        )
        return partial(
            self._publish,
            self._fill_slots(merged_df, partitions, manifest, manifest.slots),
        )

    def _publish(self, manifest: _Manifest) -> None:
        self._write_manifest(manifest)
        bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES))
        )
        required_buckets = math.ceil(sum(manifest.sizes.values()) / bucket_bytes)
        if self._bucket_by is not None and required_buckets > manifest.buckets:
            # The table must double in size before it is rebucketed again, so the amortized cost per row is constant.
            df = self.read()
            resized_manifest = replace(
                manifest, buckets=2 * required_buckets, slots={}, sizes={}
            )
            buckets = _collect_partition_values(
                df, self._partition_of(resized_manifest)
            )
            self._write_manifest(
                self._fill_slots(df, buckets, resized_manifest, manifest.slots)
            )

    def _fill_slots(
        self,
        df: DataFrame,
        partitions: set[str],
        base: _Manifest,
        active_slots: dict[str, int],
    ) -> _Manifest:
        """Write ``df`` to the inactive slots and return an uncommitted manifest that points to them."""
        slots = {value: 1 - active_slots.get(value, 1) for value in partitions}
        if slots:
            slot_one_values = ", ".join(
                f"'{value}'" for value, slot in slots.items() if slot
            )
            slot = (
                F.expr(f"int(string({self._partition}) IN ({slot_one_values}))")
                if slot_one_values
                else F.lit(0)
            )
            staged_df = (
                df.to(self.schema)
                .withColumn(self._partition, self._partition_of(base))
                .withColumn("slot", slot)
            )
            replace_partitions(staged_df, self.path, [self._partition, "slot"])
        sizes = {
            value: files.size(self.spark, f"{self.path}/{self._folder(value, slots)}")
            for value in slots
        }
        return replace(
            base,
            version=base.version + 1,
            slots=base.slots | slots,
            sizes=base.sizes | sizes,
        )

    def _write_manifest(self, manifest: _Manifest) -> None:
        files.write_text(
            self.spark,
            f"{self.path}/_manifest/{manifest.version % 2}",
            json.dumps(asdict(manifest)),
        )

    def _manifest(self) -> _Manifest:
        """Load the latest valid manifest. Writes alternate between two files, so a partial write leaves one intact."""
        manifests = [_Manifest()]
        for name in files.list_names(self.spark, f"{self.path}/_manifest"):
            with suppress(json.JSONDecodeError):
                manifests.append(
                    _Manifest(
                        **json.loads(
                            files.read_text(self.spark, f"{self.path}/_manifest/{name}")
                        )
                    )
                )
        return max(manifests, key=lambda manifest: manifest.version)

    def _read_live(self, manifest: _Manifest, partitions: Iterable[str]) -> DataFrame:
        existing_partitions = manifest.slots.keys() & set(partitions)
        return self._read(
            self._folder(value, manifest.slots) for value in existing_partitions
        ).filter(self._keep)

    def _partition_of(self, manifest: _Manifest) -> Column:
        if self._bucket_by is None:
            return F.col(self._partition)
        return F.pmod(F.hash(self._bucket_by), F.lit(manifest.buckets))

    def _folder(self, value: str, slots: dict[str, int]) -> str:
        return f"{self._partition}={value}/slot={slots[value]}"


class Archive(_PartitionedParquet):
    """An append-only table, deduplicated by key and partitioned by ``event_day`` and ingestion ``batch``.

    ``event_day`` is the date of the ``time`` column. Rows with the same key must be duplicates. They then share a day,
    so even a late-arriving duplicate is detected by scanning only that day's partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time: str,
    ):
        super().__init__(spark, path, f"{schema}, event_day DATE, batch BIGINT")
        self._keys = list(keys)
        self._time = time

    def add(
        self,
        df: DataFrame,
        batch: int,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append the rows with new keys, after applying ``transform``, and return all archived rows for ``batch``.

        This includes rows written by a previous attempt. Advance the batch number once the result has been consumed.
        """
        df = df.withColumn("event_day", truncate_to_day(self._time))
        day_dirs = {
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith("event_day=")
        }
        existing_df = self._read(
            day_dirs
            and day_dirs
            & {
                f"event_day={day}"
                for day in _collect_partition_values(df, F.col("event_day"))
            }
        )
        new_df = (
            df.dropDuplicates(self._keys)
            .join(existing_df, self._keys, "anti")
            .withColumn("batch", F.lit(batch))
        )
        new_df = materialize(
            (transform(new_df) if transform else new_df).to(self.schema)
        )
        previous_attempt_df = self._read_matching(f"event_day=*/batch={batch}")
        append_rows(new_df, self.path, ["event_day", "batch"])
        return new_df.union(previous_attempt_df)

    def read(self) -> DataFrame:
        return self._read_matching("event_day=*")


class QuarantineTable(_PartitionedParquet):
    """A table of rejected rows, partitioned by batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, f"{schema}, batch BIGINT")

    def put(self, df: DataFrame, batch: int) -> None:
        """Write ``df`` to the partition for ``batch``, overwriting the output of any previous attempt."""
        replace_table(df.select(self.schema.names[:-1]), f"{self.path}/batch={batch}")

    def read(self) -> DataFrame:
        return self._read_matching("batch=*")


def _collect_partition_values(df: DataFrame, partition_col: Column) -> set[str]:
    """Return the distinct partition values in ``df`` as strings."""
    return set(df.agg(F.collect_set(partition_col).cast("array<string>")).first()[0])
