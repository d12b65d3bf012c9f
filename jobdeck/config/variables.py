"""Detect undefined SQL variables and resolve variables that reference other variables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobdeck.config.sources import resolve_sql_sources
from jobdeck.functions.properties import SETTING_PREFIX, VARIABLE_PREFIX
from jobdeck.functions.runs import LABEL_SETTING
from jobdeck.functions.sql_text import PLACEHOLDER_PATTERN, placeholder_key
from jobdeck.functions.values import (
    extract_all_matches,
    concat_distinct_ordered,
    strip_prefix,
)
from jobdeck.operators.graphs import dependency_depths
from jobdeck.operators.skew import optional_lookup, spread_join
from jobdeck.sources.scratch import materialize

# The property that always holds the run's label.
LABEL_KEY = SETTING_PREFIX + LABEL_SETTING

# SET hivevar:name= defines a variable and SET [hiveconf:]name= a setting. Captures hivevar: and the name.
_ASSIGNMENT_PATTERN = (
    r"(?<!\w)(?i:SET)\s++(?:(hivevar:)|hiveconf:)?([A-Za-z0-9_.]++)\s*+="
)

# Escape sequence for dollar signs that do not start a placeholder. Used during expansion so that concatenating
# tokens cannot form a new placeholder.
_ESCAPED_DOLLAR = "$_"


def undefined_variables(
    runs: DataFrame, props: DataFrame, scripts: DataFrame
) -> DataFrame:
    """Return the properties referenced by each run's SQL that neither the run nor an earlier ``SET`` defines.

    The run's label is always defined. Each script version is scanned once, regardless of how many runs use it.
    """
    sources = resolve_sql_sources(runs, props, scripts)
    script_runs = sources.filter("script_id IS NOT NULL").select("run_id", "script_id")
    script_refs = materialize(_find_required_properties(scripts, "script_id", "body"))
    script_refs_by_run = spread_join(
        script_runs, script_refs, ["script_id"], "inner", spread_by="run_id"
    ).drop("script_id")
    required_props = _find_required_properties(sources, "run_id", "query").unionByName(
        script_refs_by_run
    )
    defined_props = (
        get_variable_definitions(props).select("run_id", "prop_key").distinct()
    )
    return required_props.filter(F.col("prop_key") != LABEL_KEY).join(
        defined_props, ["run_id", "prop_key"], "anti"
    )


def variable_resolution(props: DataFrame) -> DataFrame:
    """Expand the placeholders in each run's variables, marking unresolvable variables ``cycle`` or ``undefined``."""
    nodes = materialize(
        get_variable_definitions(props).distinct().withColumnRenamed("prop_key", "node")
    )
    edges = nodes.withColumn(
        "placeholder", F.explode(extract_all_matches("prop_value", PLACEHOLDER_PATTERN))
    ).select(
        "run_id",
        F.col("node").alias("src"),
        placeholder_key("placeholder").alias("dst"),
    )
    status = (
        F.when(F.col("loops"), "cycle")
        .when(F.col("dangles"), "undefined")
        .otherwise("ok")
    )
    escaped_value = F.regexp_replace(
        "prop_value", rf"(?!{PLACEHOLDER_PATTERN})\$", rf"\{_ESCAPED_DOLLAR}"
    )
    values = materialize(
        dependency_depths(nodes, edges, ["run_id"]).select(
            "run_id",
            "node",
            status.alias("status"),
            "depth",
            F.when(F.isnotnull("depth"), escaped_value).alias("text"),
        )
    )
    # Each iteration substitutes values expanded by the previous ones, doubling the resolved depth.
    for iteration in range((values.agg(F.max("depth")).first()[0] or 0).bit_length()):
        needs_expansion = F.zeroifnull("depth") >= 1 << iteration
        values = values.filter(~needs_expansion).union(
            materialize(_expand_placeholders(values.filter(needs_expansion), values))
        )
    return values.filter(F.col("node").startswith(VARIABLE_PREFIX)).select(
        "run_id",
        strip_prefix("node", VARIABLE_PREFIX).alias("name"),
        "status",
        F.replace("text", F.lit(_ESCAPED_DOLLAR), F.lit("$")).alias("resolved"),
        "depth",
    )


def get_variable_definitions(props: DataFrame) -> DataFrame:
    """Return the properties that placeholders can reference."""
    return props.filter(
        F.col("prop_key").startswith(VARIABLE_PREFIX)
        | F.col("prop_key").startswith(SETTING_PREFIX)
    )


def _find_required_properties(df: DataFrame, id_col: str, sql_col: str) -> DataFrame:
    """Count placeholder ``occurrences`` per SQL text and property, up to the property's first assignment in that text."""
    tokens = extract_all_matches(
        sql_col, f"{PLACEHOLDER_PATTERN}|{_ASSIGNMENT_PATTERN}"
    )
    is_reference = F.col("token").startswith("$")
    prefix = F.when(
        F.regexp_extract("token", _ASSIGNMENT_PATTERN, 1) == "", SETTING_PREFIX
    ).otherwise(VARIABLE_PREFIX)
    assigned_key = F.concat(prefix, F.regexp_extract("token", _ASSIGNMENT_PATTERN, 2))
    first_assignment = F.min(F.when(~is_reference, F.col("position"))).over(
        Window.partitionBy(id_col, "prop_key")
    )
    return (
        df.select(id_col, F.posexplode(tokens).alias("position", "token"))
        .withColumn(
            "prop_key",
            F.when(is_reference, placeholder_key("token")).otherwise(assigned_key),
        )
        .withColumn("first_assignment", first_assignment)
        .filter("first_assignment IS NULL OR position < first_assignment")
        .groupBy(id_col, "prop_key")
        .agg(F.count("*").alias("occurrences"))
    )


def _expand_placeholders(unresolved: DataFrame, values: DataFrame) -> DataFrame:
    """Replace each placeholder in ``unresolved`` with the current text of the property it references."""
    token = F.col("piece")
    tokens = unresolved.select(
        "run_id",
        "node",
        "status",
        "depth",
        F.posexplode(
            extract_all_matches(
                "text", rf"{PLACEHOLDER_PATTERN}|(?:[^$]++|\$(?!\{{))++"
            )
        ).alias("position", "piece"),
    ).withColumn(
        "target",
        F.when(
            token.startswith("${"),
            F.struct("run_id", placeholder_key(token).alias("node")),
        ),
    )
    replacements = values.select(
        F.struct("run_id", "node").alias("target"), F.col("text").alias("replacement")
    )
    return (
        optional_lookup(tokens, replacements, "target")
        .groupBy("run_id", "node", "status", "depth")
        .agg(
            concat_distinct_ordered("position", F.coalesce("replacement", token)).alias(
                "text"
            )
        )
    )
