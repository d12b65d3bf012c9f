"""Parse the select lists of statements that write tables into rows.

Window functions track parenthesis depth to split a statement into flat query blocks, and regexes then extract each
block's relations and select items. This covers typical warehouse scripts without a full SQL parser.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobdeck.functions.sql_text import QUOTED_IDENTIFIER_PATTERN
from jobdeck.functions.values import (
    ColumnOrName,
    extract_all_matches,
    extract_first_match,
    concat_distinct_ordered,
    strip_space,
)
from jobdeck.sqltext.lineage import current_statements

STATEMENT_KEY = ["script_id", "piece"]

# Keywords that end a select list or FROM clause, join relations, or appear inside an expression.
_CLAUSE_KEYWORDS = "select|from|where|group|having|window|qualify|order|sort|distribute|cluster|limit|insert"
_JOIN_KEYWORDS = (
    "on|using|join|inner|left|right|full|cross|natural|semi|anti|lateral|tablesample"
)
_OPERATOR_KEYWORDS = "and|or|not|in|is|like|rlike|regexp|between|div|case|when|then|else|distinct|interval|over|exists"
_OTHER_KEYWORDS = "end|null|true|false|from|where|asc|desc|unbounded|preceding|following|current_date|current_timestamp"
_KEYWORD_PHRASES = r"(?:partition|order)\s+by|(?:rows|range)\s+between|current\s+row|extract\s*\(\s*\w+|(?:nulls|as|over)\s+\w+"

# An identifier is a word, placeholder or backticked name. A qualified name is dot-separated identifiers or a block ID.
_IDENTIFIER = rf"(?:(?:\w++|\$\{{[^}}]*+\}})++|{QUOTED_IDENTIFIER_PATTERN})"
_QUALIFIED_NAME = rf"(?:#\d++|{_IDENTIFIER}(?:\.{_IDENTIFIER})*+)"

# Groups: the target table, and its column list.
_WRITE = (
    r"\b(?:insert\s+(?:into|overwrite)(?!\s+(?:local\s+)?directory\b)(?:\s+table\b)?+"
    r"|create\s+(?:or\s+replace\s+)?(?:\w+\s+)?(?:table|view)(?:\s+if\s+not\s+exists)?+)"
    rf"\s+({_QUALIFIED_NAME})(?:\s*partition\s*\([^()]*\))?(?:\s*\(([^()]*)\))?"
)

# Group: the clause body up to the next clause keyword.
_CLAUSE_BODY = rf"((?:(?!(?:{_CLAUSE_KEYWORDS})\b){_QUALIFIED_NAME}|[^\w`])*+)"
_SELECT_LIST = rf"(?<![\w.`])select\b(?:\s+(?:all|distinct)\b)?{_CLAUSE_BODY}"
_FROM_CLAUSE = rf"(?<![\w.`])from\b{_CLAUSE_BODY}"

# Groups: the SEMI or ANTI join modifier, the table, and its alias.
_RELATION = rf"(?:,|\b(semi\s+|anti\s+)?join\b)\s*({_QUALIFIED_NAME})(?:\s+(?:as\s+)?+(?!(?:{_JOIN_KEYWORDS})\b)({_IDENTIFIER}))?"

# Groups: the generator's arguments, the view's alias, and its columns.
_LATERAL_VIEW = r"\blateral\s+view\s+(?:outer\s+)?\w+\s*(\([^a-z]*\))\s*(\w+)\s+as\s+(\w+(?:\s*,\s*\w+)*)"

# Groups: the CTE name, its column aliases, and the block ID.
_NAMED_BLOCK = rf"({_IDENTIFIER})(?:\s*\(([^()]*)\)\s*|\s+)as\s*(#\d+)"

# Relations that lineage cannot trace: parenthesized joins, table functions, inline tables and pivots.
_OPAQUE_RELATION = rf"(?:,|\bjoin\b)\s*(?:lateral\b|(?:{_QUALIFIED_NAME}\s*)?\()|\b(?:pivot|unpivot|values)\b"

# Groups: the name of a window, and its definition.
_NAMED_WINDOW = r"(?:\bwindow\s|,)\s*(\w+)\s+as\s*(\([^a-z]*\))"

# Group: the parameters of a lambda.
_LAMBDA = r"(\w+|\([\w\s+]*\))\s*->"

# Groups: an expression, and its candidate alias.
_ALIAS = rf"(?s)\A(.*[\w)\]`])\s+(?:as\s+)?(?!(?:{_OTHER_KEYWORDS})\z)(?!\d)({_IDENTIFIER})\z"

# Keywords, numbers and function names are matched only to skip them. The group captures a column reference.
_SYNTAX = rf"(?:{_KEYWORD_PHRASES}|interval\s+\d+\s+\w+|(?:date|timestamp)\s+0|{_OPERATOR_KEYWORDS}|{_OTHER_KEYWORDS})\b"
_COLUMN = (
    rf"{_SYNTAX}|(?=[\d$]){_QUALIFIED_NAME}|{_QUALIFIED_NAME}\s*\(|({_QUALIFIED_NAME})"
)

_SET_OPERATOR = r"(?<![\w.`])(?:union|intersect|except)\b(?:\s+(?:all|distinct)\b)?"
_STAR = rf"\A(?:{_QUALIFIED_NAME}\.)?\*\z"
_PLAIN_COLUMN = rf"\A(?![\d$#]|(?:{_OTHER_KEYWORDS})\z){_QUALIFIED_NAME}\z|{_STAR}"


def query_blocks(scripts: DataFrame) -> DataFrame:
    """Return one row per query and subquery, with its ``block`` ID, ``text`` and last token position (``ends``).

    In the text, each subquery is replaced with its block ID. Any other parenthesized text is upper-cased and has its
    commas replaced with ``+`` so that the clause and list patterns do not match inside it.
    """
    subquery_paren, start_marker = "(;", ";"
    statement = F.regexp_replace(F.lower("statement"), r"\bdistinct\s+from\b", "=")
    marked_statement = F.regexp_replace(
        statement, r"\((?=\s*(?:select|with|from)\b)", subquery_paren + start_marker
    )
    tokens = extract_all_matches(
        marked_statement, rf"\(;?|[);]|(?:[^();`]++|{QUOTED_IDENTIFIER_PATTERN})++"
    )
    token = F.col("token")
    position = F.col("position")
    in_query = F.col("in_query")
    is_open = token.startswith("(")
    is_close = token == ")"

    def accumulate(aggregate: Column, *partition_by: str) -> Column:
        return aggregate.over(
            Window.partitionBy(*STATEMENT_KEY, *partition_by).orderBy("position")
        )

    text = (
        F.when(token == subquery_paren, F.format_string(" #%s ", position + 1))
        .when(~in_query, F.upper(F.replace(token, F.lit(","), F.lit("+"))))
        .when(token.isin(start_marker, ")"), " ")
        .otherwise(token)
    )
    return (
        current_statements(scripts, literal_as=" 0 ")
        .filter(F.lower("statement").rlike(_WRITE))
        .select(*STATEMENT_KEY, F.posexplode(tokens).alias("position", "token"))
        .withColumn(
            "depth",
            accumulate(F.count_if(is_open))
            - accumulate(F.count_if(is_close))
            + is_close.cast("int"),
        )
        .withColumn(
            "opener",
            accumulate(F.last(F.when(is_open, token), ignorenulls=True), "depth"),
        )
        .withColumn("in_query", ~F.col("opener").eqNullSafe("("))
        .withColumn(
            "nesting",
            accumulate(F.count_if(token == start_marker))
            - accumulate(F.count_if(is_close & in_query)),
        )
        .withColumn(
            "start",
            accumulate(
                F.max(F.when(token == start_marker, position).otherwise(0)), "nesting"
            ),
        )
        .groupBy(*STATEMENT_KEY, F.format_string("#%s", "start").alias("block"))
        .agg(
            concat_distinct_ordered(position, text).alias("text"),
            F.max(position).alias("ends"),
        )
    )


def named_blocks(blocks: DataFrame) -> DataFrame:
    """Add each block's ``given_name`` (its CTE name, or else its ID) and ``given_columns`` (any CTE column aliases)."""
    ctes = blocks.withColumn(
        "definition", F.explode(extract_all_matches("text", _NAMED_BLOCK))
    ).select(
        *STATEMENT_KEY,
        _unquote(F.regexp_extract("definition", _NAMED_BLOCK, 1)).alias("given_name"),
        _parse_identifier_list(F.regexp_extract("definition", _NAMED_BLOCK, 2)).alias(
            "given_columns"
        ),
        F.regexp_extract("definition", _NAMED_BLOCK, 3).alias("block"),
    )
    return blocks.join(ctes, [*STATEMENT_KEY, "block"], "left").withColumn(
        "given_name", F.nvl("given_name", "block")
    )


def collect_statement_blocks(blocks: DataFrame) -> DataFrame:
    """Collect the ``named_blocks`` of each statement into one array."""
    block_list = F.collect_list(
        F.struct("ends", "block", F.col("given_name").alias("name"))
    )
    return blocks.groupBy(*STATEMENT_KEY).agg(block_list.alias("known"))


def select_arms(blocks: DataFrame) -> DataFrame:
    """Return one row per select list of the ``named_blocks``, with its ``items``, source relations and target table.

    Blocks are split into branches at set operators, and branches are split at each INSERT into arms that share the
    FROM clause (multi-insert). ``listed`` holds the explicit column list of the target table or CTE.
    """
    branches = F.posexplode(F.split("text", _SET_OPERATOR)).alias("branch", "text")
    select_from_subquery = F.regexp_replace("text", r"(#\d+)\s*\z", " select * from $1")
    from_clause = F.concat(F.lit(","), F.regexp_extract("text", _FROM_CLAUSE, 1))
    relations_text = F.regexp_replace(from_clause, _LATERAL_VIEW, " ")
    select_list = F.regexp_extract("arm", _SELECT_LIST, 1)
    arm = F.col("arm")
    target_columns = _parse_identifier_list(F.regexp_extract(arm, _WRITE, 2))
    partition_spec = F.regexp_extract(arm, r"\bpartition\s*\(([^()]*)\)", 1)
    static_partitions = F.transform(
        extract_all_matches(F.lower(partition_spec), rf"({_IDENTIFIER})\s*=", 1),
        _unquote,
    )
    return (
        blocks.select(
            *STATEMENT_KEY, "block", "ends", "given_name", "given_columns", branches
        )
        .withColumn(
            "text",
            F.when(F.col("text").rlike(_SELECT_LIST), F.col("text")).otherwise(
                select_from_subquery
            ),
        )
        .withColumn("arm", F.explode(F.split("text", r"(?=\binsert\s)")))
        .withColumns(
            {
                "items": F.transform(
                    extract_all_matches(
                        select_list, rf"(?:[^,`]++|{QUOTED_IDENTIFIER_PATTERN})++"
                    ),
                    strip_space,
                ),
                "relations": F.array_compact(
                    F.transform(
                        extract_all_matches(relations_text, _RELATION), _parse_relation
                    )
                ),
                "lateral_views": F.transform(
                    extract_all_matches(from_clause, _LATERAL_VIEW), _parse_lateral_view
                ),
                "windows": extract_all_matches("text", _NAMED_WINDOW),
                "is_opaque": relations_text.rlike(_OPAQUE_RELATION)
                | select_list.rlike(r"\busing\b"),
                "is_plain_join": ~from_clause.rlike(r"\b(?:using|natural|lateral)\b"),
                "target_table": _unquote(extract_first_match(arm, _WRITE, 1)),
                "listed": F.when(F.size(target_columns) > 0, target_columns).otherwise(
                    F.col("given_columns")
                ),
                "inserts": arm.startswith("insert"),
                "creates": arm.rlike(r"\A\s*create\b")
                & ~arm.rlike(r"\bif\s+not\s+exists\b"),
                "fixed_partitions": static_partitions,
                "open_partitions": F.array_except(
                    _parse_identifier_list(partition_spec), static_partitions
                ),
            }
        )
        .drop("text", "arm", "given_columns")
    )


def select_items(arms: DataFrame) -> DataFrame:
    """Return one row per item of the schema-resolved arms, with its ``name`` and column references (``mentions``).

    An insert names its items by position, with dynamic partition columns last, and later branches of a union inherit
    their target and names from the first. An unexpanded star makes positions unknown, so it and every item after it
    are flagged as ambiguous (``adrift``) and get one row per candidate name.
    """
    item = F.col("item")
    index = F.col("index")
    assigned_names = F.col("given")
    is_later_branch = F.col("branch") > 0
    block_window = Window.partitionBy(*STATEMENT_KEY, "block")

    def inherit_from_first_branch(value: Column) -> Column:
        return F.when(
            is_later_branch, F.max(F.when(~is_later_branch, value)).over(block_window)
        ).otherwise(value)

    def get_target_column(_: Column, position: Column) -> Column:
        partition_column = F.get(
            "open_partitions", position - F.size("items") + F.size("open_partitions")
        )
        return F.coalesce(
            partition_column,
            F.get("target_columns", position),
            F.format_string("_c%s", position),
        )

    has_star = F.exists("items", is_star)
    positional_names = (
        F.when(
            F.isnotnull("target_columns") & has_star,
            F.concat("target_columns", "open_partitions"),
        )
        .when(F.isnotnull("target_columns"), F.transform("items", get_target_column))
        .when(F.size("listed") > 0, F.col("listed"))
    )
    output_names = F.coalesce(
        positional_names, F.when(~has_star, F.transform("items", item_name))
    )
    is_position_unknown = assigned_names.isNotNull() & F.exists(
        F.slice("items", 1, index + 1), is_star
    )
    candidate_names = (
        F.when(
            is_position_unknown,
            F.filter(assigned_names, lambda _, position: position >= index),
        )
        .when(is_later_branch & assigned_names.isNull(), F.array(F.lit("*")))
        .otherwise(
            F.array(F.coalesce(F.get(assigned_names, index), item_name(item, index)))
        )
    )
    return (
        arms.withColumn(
            "given",
            F.when(is_later_branch, inherit_from_first_branch(output_names)).otherwise(
                positional_names
            ),
        )
        .withColumn("target_table", inherit_from_first_branch(F.col("target_table")))
        .select("*", F.posexplode("items").alias("index", "item"))
        .withColumn("expression", _strip_alias(item))
        .select(
            *STATEMENT_KEY,
            "block",
            "ends",
            "relations",
            "lateral_views",
            "target_table",
            _extract_item_column_refs(F.col("expression"), F.col("windows")).alias(
                "mentions"
            ),
            (~F.col("expression").rlike(_PLAIN_COLUMN)).alias("computed"),
            F.col("is_opaque").alias("untraced"),
            is_position_unknown.alias("adrift"),
            F.explode(candidate_names).alias("name"),
        )
    )


def is_star(item: Column) -> Column:
    return item.rlike(_STAR)


def item_name(item: Column, index: Column) -> Column:
    """Return an item's output name: its alias, else its column name if it is a plain reference, else ``_c<index>``."""
    alias = F.when(_strip_alias(item) != item, F.regexp_extract(item, _ALIAS, 2))
    column_name = F.when(item.rlike(_PLAIN_COLUMN), F.substring_index(item, ".", -1))
    return _unquote(F.coalesce(alias, column_name, F.format_string("_c%s", index)))


def _strip_alias(item: Column) -> Column:
    """Return a select item without its alias."""
    expression = F.regexp_replace(extract_first_match(item, _ALIAS, 1), r"\s+as\z", "")
    return F.when(
        ~expression.rlike(rf"\b(?:{_OPERATOR_KEYWORDS}|interval\s+\d+)\z"), expression
    ).otherwise(item)


def _parse_relation(text: Column) -> Column:
    """Parse the ``table`` and ``alias`` of a relation. Return null for semi and anti joins, which only filter."""
    table = _unquote(F.regexp_extract(text, _RELATION, 2))
    alias = F.coalesce(
        _unquote(extract_first_match(text, _RELATION, 3)),
        F.substring_index(table, ".", -1),
    )
    return F.when(
        F.regexp_extract(text, _RELATION, 1) == "",
        F.struct(table.alias("table"), alias.alias("alias")),
    )


def _parse_lateral_view(text: Column) -> Column:
    """Parse a lateral view into its ``inputs`` and its ``outputs``, the latter both unqualified and qualified."""
    arguments, alias, columns = (
        F.regexp_extract(text, _LATERAL_VIEW, group) for group in (1, 2, 3)
    )
    names = extract_all_matches(columns, r"\w+")
    qualified_names = F.transform(names, lambda name: F.concat_ws(".", alias, name))
    return F.struct(
        _extract_column_refs(arguments).alias("inputs"),
        F.concat(names, qualified_names).alias("outputs"),
    )


def _parse_identifier_list(list_text: Column) -> Column:
    return F.transform(
        extract_all_matches(F.lower(list_text), rf"(?:\A|\+)\s*({_IDENTIFIER})", 1),
        _unquote,
    )


def _extract_item_column_refs(expression: Column, windows: Column) -> Column:
    """Extract the column references in an expression and the named windows it uses, excluding lambda parameters."""
    window_names = extract_all_matches(F.lower(expression), r"\bover\s+(\w+)", 1)
    used_windows = F.filter(
        windows,
        lambda window: F.array_contains(
            window_names, F.regexp_extract(window, _NAMED_WINDOW, 1)
        ),
    )
    window_columns = F.transform(
        used_windows,
        lambda window: _extract_column_refs(F.regexp_extract(window, _NAMED_WINDOW, 2)),
    )
    lambda_params = extract_all_matches(
        F.array_join(extract_all_matches(F.lower(expression), _LAMBDA, 1), " "), r"\w+"
    )
    names = F.array_union(_extract_column_refs(expression), F.flatten(window_columns))
    return F.filter(
        names,
        lambda name: ~F.array_contains(lambda_params, F.substring_index(name, ".", 1)),
    )


def _extract_column_refs(expression: Column) -> Column:
    """Extract the column references in an expression, excluding functions, keywords, types and numbers."""
    names = F.when(expression.rlike(_STAR), F.array(expression)).otherwise(
        extract_all_matches(F.lower(expression), _COLUMN, 1)
    )
    return F.array_distinct(F.transform(F.array_remove(names, ""), _unquote))


def _unquote(name: ColumnOrName) -> Column:
    return F.replace(name, F.lit("`"))
