"""Column lineage: the source columns of each column that the current scripts write.

Each select item produces edges from an output column of its query block to columns of the block's relations.
Iterative joins then follow the edges through subqueries and common table expressions (CTEs) to the base tables.

If a table's schema is known, stars are expanded and inserted columns are matched to target columns by position.
Otherwise a target column keeps the name used in the script, and ``*`` represents all columns of a table. An
unqualified column over several relations is traced to each and marked ambiguous, as is a column populated from an
unknown position of an unexpanded star. Columns used only to filter, join or sort do not count as sources.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobdeck.sources.scratch import materialize
from jobdeck.sqltext import selects
from jobdeck.sqltext.layouts import resolve_schemas
from jobdeck.sqltext.selects import STATEMENT_KEY


def column_lineage(scripts: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return one row per script, target column and source column. Constant columns have a null source.

    ``derivation`` is ``copied`` if the value passes through unchanged and ``computed`` otherwise. It is ``untraced``,
    with a null source, if the lineage crosses an unsupported construct, such as a parenthesized join or a pivot.
    """
    edges = materialize(_block_edges(_parse_blocks(scripts), catalog))
    inner_edges = edges.select(
        *STATEMENT_KEY,
        F.col("block").alias("source_block"),
        F.collect_set("name")
        .over(Window.partitionBy(*STATEMENT_KEY, "block"))
        .alias("offered"),
        F.struct(*edges.columns).alias("inner"),
    )
    frontier = edges.filter("target_table IS NOT NULL")
    resolved = frontier.filter("source_block IS NULL")
    while not (unresolved := frontier.filter("source_block IS NOT NULL")).isEmpty():
        frontier = materialize(
            _resolve_block_sources(unresolved, inner_edges).select(edges.columns)
        )
        resolved = resolved.union(frontier.filter("source_block IS NULL"))
    derivation = (
        F.when(F.col("untraced"), "untraced")
        .when(F.some("computed"), "computed")
        .otherwise("copied")
    )
    # A block ID remains as a source only if a parenthesis was never closed, and such a statement writes nothing.
    return (
        resolved.filter("source_table IS NULL OR source_table NOT LIKE '#%'")
        .withColumnRenamed("name", "target_column")
        .groupBy(
            "script_id",
            "target_table",
            "target_column",
            "source_table",
            "source_column",
            "untraced",
        )
        .agg(
            derivation.alias("derivation"),
            (F.every("ambiguous") | F.col("untraced")).alias("ambiguous"),
        )
        .drop("untraced")
    )


def find_mismatched_inserts(scripts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find inserts in the current scripts whose column count or order does not match the target schema.

    Inserts match columns by position. ``misplaced`` lists the selected names that have a different position in the
    target, so their values are written to the wrong column. Columns in the PARTITION clause are not counted, and
    inserts with unknown schemas are skipped.
    """
    selected_columns = F.col("selected")
    target_columns = F.col("target_columns")
    selected_count = F.greatest(F.size("items") - F.size("open_partitions"), F.lit(0))

    def is_misplaced(name: Column, position: Column) -> Column:
        return F.array_contains(target_columns, name) & ~F.get(
            target_columns, position
        ).eqNullSafe(name)

    return (
        resolve_schemas(selects.select_arms(_parse_blocks(scripts)), catalog)
        .filter(
            target_columns.isNotNull()
            & (selected_count > 0)
            & ~F.col("is_opaque")
            & ~F.exists("items", selects.is_star)
        )
        .withColumn(
            "selected",
            F.slice(F.transform("items", selects.item_name), 1, selected_count),
        )
        .select(
            "script_id",
            "target_table",
            F.size(selected_columns).alias("selected_count"),
            F.size(target_columns).alias("column_count"),
            F.array_join(F.filter(selected_columns, is_misplaced), ", ").alias(
                "misplaced"
            ),
        )
        .filter("selected_count != column_count OR misplaced != ''")
        .distinct()
    )


def _parse_blocks(scripts: DataFrame) -> DataFrame:
    return selects.named_blocks(materialize(selects.query_blocks(scripts)))


def _block_edges(blocks: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Link each column of a block to columns of its relations. ``source_block`` is set if the relation is a block."""
    column_ref = F.col("mention")

    def strip_qualifier(qualifier: Column) -> Column:
        return F.when(
            column_ref.startswith(F.concat(qualifier, F.lit("."))),
            F.substr(column_ref, F.length(qualifier) + 2),
        )

    def strip_relation_prefix(relation: Column) -> Column:
        return F.coalesce(
            strip_qualifier(relation["alias"]), strip_qualifier(relation["table"])
        )

    matching_views = F.filter(
        "lateral_views", lambda view: F.array_contains(view["outputs"], column_ref)
    )
    matching_relations = F.filter(
        "relations", lambda relation: strip_relation_prefix(relation).isNotNull()
    )
    is_subquery = column_ref.rlike(r"\A#\d+\z")
    candidates = (
        F.when(
            is_subquery,
            F.array(F.struct(column_ref.alias("table"), column_ref.alias("alias"))),
        )
        .when(F.size(matching_relations) > 0, matching_relations)
        .when(column_ref.isNotNull(), F.col("relations"))
    )
    source_column = F.substring_index(
        F.coalesce(strip_relation_prefix(F.col("relation")), column_ref), ".", 1
    )
    edges = (
        selects.select_items(resolve_schemas(selects.select_arms(blocks), catalog))
        .withColumn(
            "mention", F.explode_outer(F.when(~F.col("untraced"), F.col("mentions")))
        )
        .withColumn("lateral_view", F.get(matching_views, 0))
        .withColumn(
            "mention",
            F.explode_outer(F.coalesce("lateral_view.inputs", F.array(column_ref))),
        )
        .withColumn("candidates", candidates)
        .withColumn("relation", F.explode_outer("candidates"))
    )

    def is_match_in_scope(block: Column) -> Column:
        # A block may only reference blocks that end before it, which guarantees that the traversal terminates.
        return (block["name"] == F.col("relation.table")) & (
            block["ends"] < F.col("ends")
        )

    return edges.join(selects.collect_statement_blocks(blocks), STATEMENT_KEY).select(
        *STATEMENT_KEY,
        "block",
        "target_table",
        "name",
        F.col("relation.table").alias("source_table"),
        F.array_max(F.filter("known", is_match_in_scope))["block"].alias(
            "source_block"
        ),
        F.when(is_subquery, "*")
        .when(F.isnotnull("relation"), source_column)
        .alias("source_column"),
        (F.col("computed") | F.isnotnull("lateral_view")).alias("computed"),
        F.greatest(
            (F.array_size("candidates") > 1) & (column_ref != "*"), F.col("adrift")
        ).alias("ambiguous"),
        (F.col("untraced") | (column_ref.isNotNull() & F.isnull("relation"))).alias(
            "untraced"
        ),
    )


def _resolve_block_sources(edges: DataFrame, inner_edges: DataFrame) -> DataFrame:
    """Replace each source that is a query block's column with that column's own sources."""
    source_column = F.col("source_column")
    inner_name = F.col("inner.name")
    matches_via_star = (inner_name == "*") & ~F.array_contains("offered", source_column)
    is_passthrough = (inner_name == "*") & ~F.col("inner.untraced")
    return (
        edges.join(inner_edges, [*STATEMENT_KEY, "source_block"])
        .filter(
            (source_column == inner_name) | (source_column == "*") | matches_via_star
        )
        .withColumns(
            {
                "name": F.when(F.col("name") == "*", inner_name).otherwise(
                    F.col("name")
                ),
                "source_table": F.col("inner.source_table"),
                "source_block": F.col("inner.source_block"),
                "source_column": F.when(is_passthrough, source_column).otherwise(
                    F.col("inner.source_column")
                ),
                "computed": F.col("computed") | F.col("inner.computed"),
                "ambiguous": F.col("ambiguous") | F.col("inner.ambiguous"),
                "untraced": F.col("inner.untraced"),
            }
        )
    )
