"""Test column lineage against manually derived expected results.

Expected edges are written as ``target <- source`` for a copied column, with ``<=`` for a computed column,
``<?`` for an ambiguous source and ``<!`` for an untraced column.
"""

from collections import defaultdict

import pytest

from jobdeck.sqltext import queries as sqltext
from jobdeck.sqltext.columns import column_lineage, find_mismatched_inserts
from tests.helpers import assert_rows, at, make_df

CASES = {
    "INSERT INTO d.t SELECT a.x, sum(a.y + b.z) AS total, count(*) n "
    "FROM d.a a JOIN d.b b ON a.k = b.k WHERE a.w > 1": [
        "d.t.x <- d.a.x",
        "d.t.total <= d.a.y",
        "d.t.total <= d.b.z",
        "d.t.n <= None.None",
    ],
    "insert overwrite table `D`.`T` partition (dt='${dt}') (p, q) select `odd;(name`, 'x, from y' from d.a -- , z": [
        "d.t.p <- d.a.odd;(name",
        "d.t.q <= None.None",
    ],
    "CREATE TABLE d.t AS SELECT x FROM d.a LEFT SEMI JOIN d.b ON a.k = b.k": [
        "d.t.x <- d.a.x"
    ],
    "CREATE VIEW v AS SELECT x, b.y.field f FROM d.a, d.b": [
        "v.x <? d.a.x",
        "v.x <? d.b.x",
        "v.f <- d.b.y",
    ],
    "WITH a AS (SELECT x + 1 AS y, z FROM a), b AS (SELECT * FROM a) INSERT INTO d.t SELECT * FROM b": [
        "d.t.y <= a.x",
        "d.t.z <- a.z",
    ],
    "INSERT INTO d.t SELECT coalesce(n.v, o.v) FROM d.t o "
    "FULL OUTER JOIN (SELECT max(w) v, u FROM (SELECT * FROM d.a) i) n": [
        "d.t._c0 <= d.a.w",
        "d.t._c0 <= d.t.v",
    ],
    "FROM d.a s INSERT OVERWRITE TABLE d.t SELECT s.* WHERE s.ok INSERT INTO d.u SELECT s.x AS y WHERE NOT s.ok": [
        "d.t.* <- d.a.*",
        "d.u.y <- d.a.x",
    ],
    "INSERT INTO d.t SELECT x AS v FROM d.a UNION ALL SELECT y FROM d.b": [
        "d.t.v <- d.a.x",
        "d.t.v <- d.b.y",
    ],
    "INSERT INTO d.t (SELECT x AS v FROM d.a) UNION (SELECT y AS v FROM d.b)": [
        "d.t.v <- d.a.x",
        "d.t.v <- d.b.y",
    ],
    "INSERT INTO d.t SELECT CASE WHEN p IS NULL THEN CAST(q AS DECIMAL(9, 2)) ELSE ${floor} END, p AND r "
    "FROM ${db}.a": [
        "d.t._c0 <= ${db}.a.p",
        "d.t._c0 <= ${db}.a.q",
        "d.t._c1 <= ${db}.a.p",
        "d.t._c1 <= ${db}.a.r",
    ],
    "INSERT INTO d.t SELECT extract(year FROM day) y, rank() OVER (PARTITION BY k ORDER BY v DESC) r FROM d.a": [
        "d.t.y <= d.a.day",
        "d.t.r <= d.a.k",
        "d.t.r <= d.a.v",
    ],
    "INSERT INTO d.t SELECT order_id, from_date, (SELECT max(y) FROM d.b) AS top FROM d.a ORDER BY 1": [
        "d.t.order_id <- d.a.order_id",
        "d.t.from_date <- d.a.from_date",
        "d.t.top <= d.b.y",
    ],
    "SELECT x FROM d.a; /* INSERT INTO d.t SELECT x FROM d.a */ CREATE TABLE d.t (x INT)": [],
    "INSERT INTO d.t SELECT x FROM (SELECT x FROM (SELECT": [],
    "INSERT INTO d.t SELECT id, w.word FROM d.a LATERAL VIEW explode(split(name, ' ')) w AS word": [
        "d.t.id <- d.a.id",
        "d.t.word <= d.a.name",
    ],
    "INSERT INTO d.t (o, p, q) SELECT x, * FROM (SELECT x, y FROM d.a) s": [
        "d.t.o <- d.a.x",
        "d.t.p <- d.a.x",
        "d.t.q <- d.a.y",
    ],
    "INSERT INTO d.t (o, p, q) SELECT x, * FROM d.a": [
        "d.t.o <- d.a.x",
        "d.t.p <? d.a.*",
        "d.t.q <? d.a.*",
    ],
    "WITH c (u) AS (SELECT x FROM d.a) INSERT INTO d.t SELECT u FROM c": [
        "d.t.u <- d.a.x"
    ],
    "INSERT INTO d.t SELECT a.x FROM (d.a a JOIN d.b b ON a.k = b.k) JOIN d.c c ON a.k = c.k": [
        "d.t.x <! None.None"
    ],
    "INSERT INTO d.t SELECT y FROM (SELECT * FROM d.a PIVOT (sum(v) FOR k IN (1 y))) p": [
        "d.t.y <! None.None"
    ],
    "INSERT INTO d.t SELECT transform(arr, e -> e.f + step) AS v, filter(arr, (e, i) -> i > 0) w FROM d.a": [
        "d.t.v <= d.a.arr",
        "d.t.v <= d.a.step",
        "d.t.w <= d.a.arr",
    ],
    "INSERT INTO d.t SELECT sum(x) OVER w FROM d.a WINDOW v AS (ORDER BY z), w AS (PARTITION BY k)": [
        "d.t._c0 <= d.a.x",
        "d.t._c0 <= d.a.k",
    ],
    "INSERT INTO d.t SELECT x FROM d.a UNION ALL SELECT * FROM d.b": [
        "d.t.x <- d.a.x",
        "d.t.x <? d.b.*",
    ],
    "INSERT INTO d.t SELECT * FROM d.a UNION ALL SELECT * FROM d.b": [
        "d.t.* <- d.a.*",
        "d.t.* <- d.b.*",
    ],
    "INSERT INTO k.t PARTITION (day = '1') SELECT * FROM k.a UNION ALL SELECT s.* FROM (SELECT v, w FROM d.b) s": [
        "k.t.p <- k.a.x",
        "k.t.q <- k.a.é;y",
        "k.t.p <- d.b.v",
        "k.t.q <- d.b.w",
    ],
    "INSERT OVERWRITE TABLE k.t PARTITION (day) SELECT q, dt FROM d.a": [
        "k.t.p <- d.a.q",
        "k.t.day <- d.a.dt",
    ],
    "CREATE TABLE k.a AS SELECT z FROM d.a; INSERT INTO k.t SELECT * FROM k.a": [
        "k.a.z <- d.a.z",
        "k.t.p <- k.a.z",
    ],
    "INSERT INTO k.a SELECT x, y, z FROM d.a": [
        "k.a.x <- d.a.x",
        "k.a.é;y <- d.a.y",
        "k.a._c2 <- d.a.z",
    ],
}

CATALOG = [
    ("k.t", 7, "q"),
    ("k.t", 2, "p"),
    ("k.t", 9, "day"),
    ("k.a", 1, "x"),
    ("k.a", 1, "x"),
    ("k.a", 2, "é;y"),
]


@pytest.fixture(scope="module")
def tables(spark):
    scripts = [
        (script_id, "p", str(script_id), at(), sql)
        for script_id, sql in enumerate(CASES)
    ]
    scripts.append(
        (99, "p", "0", at(days=-1), "INSERT INTO d.superseded SELECT x FROM d.a")
    )
    catalog = [(*column, None, column[2] == "day") for column in CATALOG]
    return make_df(spark, "sql_scripts", scripts), make_df(
        spark, "warehouse_columns", catalog
    )


@pytest.fixture(scope="module")
def traced(tables):
    edges_by_script = defaultdict(list)
    for row in column_lineage(*tables).collect():
        arrow = {"copied": "<-", "computed": "<=", "untraced": "<!"}[row.derivation]
        arrow = "<?" if row.ambiguous and row.source_table else arrow
        edges_by_script[row.script_id].append(
            f"{row.target_table}.{row.target_column} {arrow} {row.source_table}.{row.source_column}"
        )
    assert 99 not in edges_by_script
    return edges_by_script


@pytest.mark.parametrize(("number", "expected"), list(enumerate(CASES.values())))
def test_statement_lineage_matches_expected_edges(traced, number, expected):
    assert sorted(traced[number]) == sorted(expected)


def test_detects_inserts_with_mismatched_column_count_or_order(tables):
    last_script_id = len(CASES) - 1
    expected = [
        (last_script_id - 2, "k.t", 1, 2, "q"),
        (last_script_id - 1, "k.t", 1, 3, ""),
        (last_script_id, "k.a", 3, 2, ""),
    ]
    assert_rows(find_mismatched_inserts(*tables), expected)


def test_column_lineage_is_consistent_with_table_lineage(spark, samples):
    table_edges = set(
        map(tuple, sqltext.table_lineage(spark, samples["sf0.1"]).collect())
    )
    column_edges = (
        sqltext.column_lineage(spark, samples["sf0.1"])
        .filter("source_table IS NOT NULL")
        .collect()
    )
    assert {
        (row.script_id, row.source_table, row.target_table) for row in column_edges
    } <= table_edges
    assert {(row.script_id, row.target_table) for row in column_edges} == {
        (script_id, target) for script_id, _, target in table_edges
    }


def test_malformed_scripts_do_not_fail_job(spark, awkward_dir):
    assert all(
        row.target_table for row in sqltext.column_lineage(spark, awkward_dir).collect()
    )
