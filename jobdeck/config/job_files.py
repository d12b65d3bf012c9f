"""Parse uploaded job property files into a key-value table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobdeck.functions.properties import (
    parse_entry_key,
    split_entries,
    parse_entry_value,
    is_unparseable,
)
from jobdeck.sources.tables import replace_tables


def parse_file_properties(job_files: DataFrame) -> DataFrame:
    """Parse each valid ``body`` into ``file_id``, ``prop_key`` and ``prop_value``, keeping each key's last value."""
    entries = F.when(~is_unparseable("body"), split_entries("body"))
    # Repartitioning before the explode also parallelizes the parsing and avoids a shuffle for the groupBy.
    return (
        job_files.repartition("file_id")
        .select("file_id", F.posexplode(entries).alias("position", "entry"))
        .groupBy("file_id", parse_entry_key("entry").alias("prop_key"))
        .agg(F.max_by("entry", "position").alias("entry"))
        .select("file_id", "prop_key", parse_entry_value("entry").alias("prop_value"))
    )


def publish_job_files(job_files: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``job_properties`` and ``rejected_job_files``; return the properties plus one row per rejected file."""
    properties, rejected = replace_tables(
        output_dir,
        job_properties=parse_file_properties(job_files),
        rejected_job_files=job_files.filter(is_unparseable("body")),
    )
    return properties.withColumn("rejected", F.lit(False)).unionByName(
        rejected.select("file_id", F.lit(True).alias("rejected")),
        allowMissingColumns=True,
    )
