"""Build the launch specification of each Spark run from its properties."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobdeck.config.settings import property_value
from jobdeck.functions.properties import SPARK_FLAG_PREFIX
from jobdeck.functions.runs import is_spark_run
from jobdeck.functions.values import (
    extract_all_matches,
    null_if_empty,
    normalize_whitespace,
    strip_prefix,
)
from jobdeck.sources.scratch import materialize
from jobdeck.sources.tables import replace_tables

# Master and deploy mode used when the job does not set them.
DEFAULT_MASTER = "yarn"
DEFAULT_DEPLOY_MODE = "cluster"

_LAUNCH_KEYS = {
    "working_dir": "working.dir",
    "jar": "spark.jar",
    "properties_file": "spark.properties.file",
    "main_class": "spark.main.class",
    "master": "spark.master",
    "deploy_mode": "spark.mode",
    "app_name": "spark.app.name",
    "files": "spark.files",
    "arguments": "spark.app.arguments",
}


def build_launch_specs(runs: DataFrame, props: DataFrame) -> DataFrame:
    """Return each Spark run's application, deploy mode, extra files, flags and arguments, with paths made absolute.

    A run is ``launchable`` if it specifies a jar, a properties file and a main class.
    """
    is_flag = F.col("prop_key").startswith(SPARK_FLAG_PREFIX)
    flag_struct = F.struct(
        F.concat(F.lit("--"), strip_prefix("prop_key", SPARK_FLAG_PREFIX)).alias(
            "name"
        ),
        null_if_empty("prop_value").alias("value"),
    )
    launch_props = (
        props.filter(F.col("prop_key").isin(*_LAUNCH_KEYS.values()) | is_flag)
        .groupBy("run_id")
        .agg(
            *[
                property_value(key).alias(column)
                for column, key in _LAUNCH_KEYS.items()
            ],
            F.sort_array(F.collect_set(F.when(is_flag, flag_struct))).alias("flags"),
        )
    )
    jar = null_if_empty("jar")
    properties_file = null_if_empty("properties_file")
    main_class = null_if_empty("main_class")
    flags = F.transform(
        "flags", lambda flag: F.concat_ws(" ", flag["name"], flag["value"])
    )
    return (
        runs.filter(is_spark_run())
        .join(launch_props, "run_id", "left")
        .select(
            "run_id",
            (
                jar.isNotNull() & properties_file.isNotNull() & main_class.isNotNull()
            ).alias("launchable"),
            _to_absolute_path(jar).alias("jar"),
            _to_absolute_path(properties_file).alias("properties_file"),
            main_class.alias("main_class"),
            F.coalesce("master", F.lit(DEFAULT_MASTER)).alias("master"),
            F.coalesce("deploy_mode", F.lit(DEFAULT_DEPLOY_MODE)).alias("deploy_mode"),
            F.coalesce("app_name", main_class).alias("app_name"),
            F.concat_ws(
                ",",
                F.transform(extract_all_matches("files", "[^,]+"), _to_absolute_path),
            ).alias("files"),
            F.concat_ws(" ", flags).alias("flags"),
            F.coalesce(normalize_whitespace("arguments"), F.lit("")).alias("arguments"),
        )
    )


def publish_launch_specs(specs: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``launchable_runs`` and ``incomplete_runs`` tables and return their union."""
    specs = materialize(specs)
    launchable, incomplete = replace_tables(
        output_dir,
        launchable_runs=specs.filter("launchable"),
        incomplete_runs=specs.filter("NOT launchable"),
    )
    return launchable.union(incomplete)


def _to_absolute_path(path: Column) -> Column:
    is_relative = ~path.startswith("/") & (F.col("working_dir") != "")
    return F.when(is_relative, F.concat("working_dir", F.lit("/"), path)).otherwise(
        path
    )
