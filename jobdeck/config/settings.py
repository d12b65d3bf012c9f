"""Transformations on run properties: pivot keys to columns, apply fallbacks and build namespace maps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobdeck.functions.properties import (
    CLIENT_FLAG_PREFIX,
    SETTING_PREFIX,
    SPARK_FLAG_PREFIX,
    VARIABLE_PREFIX,
)
from jobdeck.functions.values import null_if_empty

NAMESPACE_PREFIXES = (
    SETTING_PREFIX,
    VARIABLE_PREFIX,
    CLIENT_FLAG_PREFIX,
    SPARK_FLAG_PREFIX,
)
CONNECTION_KEYS = {
    "db_url": "db.url",
    "user_name": "user.name",
    "driver_class": "driver.class",
}


def property_value(key: str) -> Column:
    """Aggregate a run's properties to the value of ``key``, or null if the key is missing."""
    return F.max(F.when(F.col("prop_key") == key, F.col("prop_value")))


def with_properties(
    runs: DataFrame, props: DataFrame, keys: Mapping[str, str]
) -> DataFrame:
    """Add a column for each entry of ``keys``, which maps column names to property keys."""
    pivoted_props = (
        props.filter(F.col("prop_key").isin(*keys.values()))
        .groupBy("run_id")
        .agg(*[property_value(key).alias(column) for column, key in keys.items()])
    )
    return runs.join(pivoted_props, "run_id", "left")


def with_fallbacks(
    runs: DataFrame, fallbacks: DataFrame, keys: Mapping[str, str]
) -> DataFrame:
    """Fill empty or null ``with_properties`` columns with the system value, falling back to the default."""
    fallbacks_by_job_type = (
        fallbacks.withColumn("prop_value", _fallback_value())
        .groupBy("job_type")
        .agg(
            F.struct(
                *[property_value(key).alias(column) for column, key in keys.items()]
            ).alias("fallback")
        )
    )
    filled_cols = {
        column: F.coalesce(null_if_empty(column), F.col("fallback")[column])
        for column in keys
    }
    return (
        runs.join(fallbacks_by_job_type, "job_type", "left")
        .withColumns(filled_cols)
        .drop("fallback")
    )


def effective_props(
    runs: DataFrame, props: DataFrame, fallbacks: DataFrame
) -> DataFrame:
    """Return each run's effective value and its origin (job, system or default) for every setting with a fallback."""
    job_props = (
        props.filter("prop_value != ''")
        .join(fallbacks, "prop_key", "semi")
        .dropDuplicates(["run_id", "prop_key"])
    )
    value = F.coalesce("prop_value", _fallback_value())
    origin = (
        F.when(F.isnotnull("prop_value"), "job")
        .when(F.col("system_value") != "", "system")
        .otherwise("default")
    )
    return (
        runs.join(fallbacks, "job_type")
        .join(job_props, ["run_id", "prop_key"], "left")
        .select("run_id", "prop_key", value.alias("prop_value"), origin.alias("origin"))
    )


def build_namespace_maps(
    props: DataFrame, prefixes: Sequence[str] = NAMESPACE_PREFIXES
) -> DataFrame:
    """Build a ``settings`` map of unprefixed keys to values for each run and namespace, sorted by key."""
    namespace = F.substring_index("prop_key", ".", 1)
    prefix_length = F.length(namespace) + 1
    setting = F.struct(F.substr("prop_key", prefix_length + 1), "prop_value")
    return (
        props.filter(F.left("prop_key", prefix_length).isin(*prefixes))
        .groupBy("run_id", namespace.alias("namespace"))
        .agg(F.map_from_entries(F.sort_array(F.collect_set(setting))).alias("settings"))
    )


def props_by_namespace(props: DataFrame) -> DataFrame:
    """Format each map from ``build_namespace_maps`` as ``name=value`` lines for display."""
    lines = F.transform(
        F.map_entries("settings"),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )
    return build_namespace_maps(props).select(
        "run_id",
        "namespace",
        F.size("settings").cast("bigint").alias("setting_count"),
        F.array_join(lines, "\n").alias("settings"),
    )


def _fallback_value() -> Column:
    return F.coalesce(null_if_empty("system_value"), "default_value")
