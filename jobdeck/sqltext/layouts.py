"""Resolve the schemas (ordered column names) of a select's source relations and target table.

A schema is looked up first in the subqueries of the same statement, then in earlier CREATE ... AS SELECT statements
of the script, and finally in the warehouse catalog.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobdeck.operators.skew import optional_lookup
from jobdeck.sources.scratch import materialize
from jobdeck.sqltext.selects import is_star, item_name


def resolve_schemas(arms: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Expand the stars in the ``items`` of ``select_arms`` and add the ``target_columns`` of each insert.

    Each pass resolves one level of nesting. Stars with an unknown schema stay unexpanded, and unknown targets are null.
    """
    arms = materialize(arms)
    catalog_schemas = (
        None if catalog is None else materialize(_catalog_schemas(arms, catalog))
    )
    previous_count = None
    while (
        star_count := arms.agg(F.sum(F.size(F.filter("items", is_star)))).first()[0]
    ) and star_count != previous_count:
        expanded = _attach_script_schemas(arms, catalog_schemas).withColumn(
            "items", F.flatten(F.transform("items", _expand_star))
        )
        arms = materialize(expanded.drop("layouts"))
        previous_count = star_count
    insert_columns = F.when(F.size("listed") > 0, F.col("listed")).otherwise(
        _columns_of(F.col("target_table"))
    )
    data_columns = F.array_except(
        insert_columns, F.concat("fixed_partitions", "open_partitions")
    )
    return _attach_script_schemas(arms, catalog_schemas).withColumn(
        "target_columns", F.when(F.col("inserts"), data_columns)
    )


def _catalog_schemas(arms: DataFrame, catalog: DataFrame) -> DataFrame:
    ordered_columns = F.sort_array(F.collect_set(F.struct("ordinal", "column_name")))[
        "column_name"
    ]
    tables = catalog.groupBy(F.col("table_name").alias("name")).agg(
        ordered_columns.alias("columns")
    )
    table_refs = arms.select(
        "script_id",
        F.explode(F.array_append("relations.table", F.col("target_table"))).alias(
            "name"
        ),
    )
    matched = optional_lookup(
        table_refs.distinct(), tables, "name", spread_by="script_id"
    ).filter("columns IS NOT NULL")
    return matched.select(
        "script_id",
        _schema_entry(F.lit(-1), F.lit(None), F.col("name"), F.col("columns")).alias(
            "layout"
        ),
    )


def _attach_script_schemas(
    arms: DataFrame, catalog_schemas: DataFrame | None
) -> DataFrame:
    """Add the script's schemas to each arm as ``layouts``. A schema with an unexpanded star has null columns."""
    item_names = F.when(~F.exists("items", is_star), F.transform("items", item_name))
    columns = F.when(F.size("listed") > 0, F.col("listed")).otherwise(item_names)
    block_schema = _schema_entry(
        F.col("piece"), F.col("ends"), F.col("given_name"), columns
    )
    table_schema = F.when(
        F.col("creates"),
        _schema_entry(F.col("piece"), F.lit(None), F.col("target_table"), columns),
    )
    first_branches = arms.filter((F.col("branch") == 0) & (F.size("items") > 0))
    schemas = first_branches.select(
        "script_id", F.explode(F.array(block_schema, table_schema)).alias("layout")
    )
    if catalog_schemas is not None:
        schemas = schemas.union(catalog_schemas)
    return arms.join(
        schemas.groupBy("script_id").agg(F.collect_list("layout").alias("layouts")),
        "script_id",
        "left",
    )


def _schema_entry(
    statement_index: Column, end_position: Column, name: Column, columns: Column
) -> Column:
    """Build a schema struct for a query block or, if ``end_position`` is null, a table visible to later statements."""
    return F.struct(
        statement_index.alias("piece"),
        end_position.cast("int").alias("ends"),
        name.alias("name"),
        columns.alias("columns"),
    )


def _columns_of(name: Column) -> Column:
    def is_match_in_scope(schema: Column) -> Column:
        is_earlier_table = schema["ends"].isNull() & (schema["piece"] < F.col("piece"))
        is_inner_block = (schema["piece"] == F.col("piece")) & (
            schema["ends"] < F.col("ends")
        )
        return (schema["name"] == name) & (is_earlier_table | is_inner_block)

    return F.array_max(F.filter("layouts", is_match_in_scope))["columns"]


def _expand_star(item: Column) -> Column:
    def get_qualified_columns(relation: Column) -> Column:
        names = _columns_of(relation["table"])
        return F.transform(
            names, lambda name: F.format_string("`%s`.`%s`", relation["alias"], name)
        )

    selects_all = (item == "*") & F.col("is_plain_join")
    star_relations = F.filter(
        "relations",
        lambda relation: selects_all
        | (item == F.concat(relation["alias"], F.lit(".*"))),
    )
    is_resolvable = is_star(item) & ~F.col("is_opaque") & (F.size(star_relations) > 0)
    return F.coalesce(
        F.when(
            is_resolvable, F.flatten(F.transform(star_relations, get_qualified_columns))
        ),
        F.array(item),
    )
