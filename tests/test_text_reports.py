"""Tests that reports on properties files and SQL text match brute-force reference implementations."""

import random
import re
from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from jobdeck.config import queries as config
from jobdeck.config.inventory import KNOWN_KEYS, KNOWN_PREFIXES
from jobdeck.config.job_files import parse_file_properties
from jobdeck.config.variables import LABEL_KEY, variable_resolution
from jobdeck.definitions import definition
from jobdeck.functions.runs import JOB_KEY_COLUMNS
from jobdeck.functions.sql_text import mask_constants, split_statements
from jobdeck.functions.values import ascii_lower
from jobdeck.jobs.sql import split_script
from jobdeck.sqltext import queries as sqltext
from tests import brute_force, helpers
from tests.awkward import generate_properties_text, sql_text
from tests.helpers import assert_rows, at, make_df, read_records, run_sql, write_tables


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, awkward_dir):
    if request.param == "sample":
        return samples["sf0.01"]
    request.getfixturevalue("unusual_session")
    return awkward_dir


def read_runs_with_props(data_dir, *job_types):
    props = brute_force.group_props_by_run(read_records(data_dir, "run_props"))
    runs = [
        run
        for run in read_records(data_dir, "runs")
        if not job_types or run["job_type"] in job_types
    ]
    return [(run, props.get(run["run_id"], {})) for run in runs]


def get_upload_as_of_run(uploads, run, id_column):
    prior_uploads = [
        upload for upload in uploads if upload["uploaded_at"] <= run["started_at"]
    ]
    return max(
        prior_uploads,
        key=lambda upload: (upload["uploaded_at"], upload[id_column]),
        default=None,
    )


def test_job_file_ingest(spark, data_dir):
    expected = []
    for file in read_records(data_dir, "job_files"):
        parsed = brute_force.parse_properties(file["body"])
        if parsed is None:
            expected.append((file["file_id"], None, None, True))
        else:
            expected += [
                (file["file_id"], key, value, False) for key, value in parsed.items()
            ]
    assert_rows(config.job_file_ingest(spark, data_dir), expected)


def test_run_overrides(spark, data_dir):
    files = defaultdict(list)
    for file in read_records(data_dir, "job_files"):
        if (parsed := brute_force.parse_properties(file["body"])) is not None:
            files[file["project"], file["flow_id"], file["job_id"]].append(
                {**file, "parsed": parsed}
            )
    expected = [
        (run["run_id"], key, file["file_id"], *difference)
        for run, props in read_runs_with_props(data_dir)
        if props
        and (
            file := get_upload_as_of_run(
                files[run["project"], run["flow_id"], run["job_id"]], run, "file_id"
            )
        )
        for key, *difference in brute_force.find_overrides(file["parsed"], props)
    ]
    assert {row[3] for row in expected} >= {"added", "changed"}
    assert_rows(config.run_overrides(spark, data_dir), expected)


def test_unknown_prop_keys(spark, data_dir):
    projects_by_key = defaultdict(list)
    for run, props in read_runs_with_props(data_dir, "sql", "spark"):
        for key in props:
            if key not in KNOWN_KEYS[run["job_type"]] and not key.startswith(
                KNOWN_PREFIXES[run["job_type"]]
            ):
                projects_by_key[run["job_type"], key].append(run["project"])
    expected = []
    for (job_type, key), projects in projects_by_key.items():
        distance, closest_key = min(
            (brute_force.edit_distance(key, known), known)
            for known in KNOWN_KEYS[job_type]
        )
        expected.append(
            (
                job_type,
                key,
                len(projects),
                len(set(projects) - {None}),
                closest_key if distance <= 2 else None,
            )
        )
    assert_rows(config.unknown_prop_keys(spark, data_dir), expected)


def read_sql_runs_with_text(data_dir):
    """Yield (run, properties, script ID, SQL text) for each SQL run."""
    scripts = defaultdict(list)
    for script in read_records(data_dir, "sql_scripts"):
        scripts[script["project"], script["script_path"]].append(script)
    for run, props in read_runs_with_props(data_dir, "sql"):
        script = (
            get_upload_as_of_run(
                scripts[run["project"], props.get("script")], run, "script_id"
            )
            or {}
        )
        source = {"body": props["query"]} if props.get("query") else script
        yield run, props, source.get("script_id"), source.get("body")


def test_undefined_variables(spark, data_dir):
    expected = [
        (run["run_id"], *variable_count)
        for run, props, _, text in read_sql_runs_with_text(data_dir)
        for variable_count in brute_force.count_undefined_variables(
            text or "", props
        ).items()
    ]
    assert expected
    assert_rows(config.undefined_variables(spark, data_dir), expected)


def test_rendered_sql(spark, data_dir):
    decisions = run_sql(data_dir, definition("sql_run_admission"))[1]
    labels = {
        run_id: label
        for run_id, decision, *_, label in decisions
        if decision == "admitted"
    }
    expected = [
        (
            run["run_id"],
            script_id,
            *brute_force.render(text, {**props, LABEL_KEY: labels[run["run_id"]]}),
        )
        for run, props, script_id, text in read_sql_runs_with_text(data_dir)
        if run["run_id"] in labels
    ]
    assert {row[2] for row in expected} >= {"ok", "undefined", "no_text"}
    assert_rows(config.rendered_sql(spark, data_dir), expected)


def test_set_statement_affects_subsequent_placeholders(spark, tmp_path):
    # The password is a dummy value.
    query = """
        SELECT ${a}; set hivevar:b = ${hiveconf:mapred.job.name};
        SET hiveconf:c=made.up; SELECT ${a}, '${hiveconf:c}'"""
    props = {"query": query, "password": "made.up"}
    props |= {"hivevar.a": "<${v0}>", "hivevar.v3000": "${b}", "hivevar.b": "${a}"}
    props |= {f"hivevar.v{depth}": f"${{v{depth + 1}}}" for depth in range(3000)}
    rows = [(1, *pair) for pair in props.items()]
    data_dir = write_tables(
        tmp_path,
        runs=[helpers.run(1)],
        run_props=rows,
        sql_scripts=[],
        memory_limits=[],
    )
    expected_sql = "SELECT ${a};\nset hivevar:b = azk_p_f_1.0;\nSET hiveconf:c=***;\nSELECT <azk_p_f_1.0>, '***'"
    assert_rows(
        config.rendered_sql(spark, data_dir), [(1, None, "cycle", expected_sql)]
    )
    assert_rows(config.undefined_variables(spark, data_dir), [])


def test_stale_input_runs(spark, data_dir):
    lineage = [
        (run, *brute_force.extract_sources_and_targets(text))
        for run, _, _, text in read_sql_runs_with_text(data_dir)
    ]
    expected = []
    for reader, reader_sources, reader_targets in lineage:
        start = reader["started_at"]
        for table in reader_sources - reader_targets:
            writers = [run for run, _, targets in lineage if table in targets]
            success_times = [
                end
                for run in writers
                if run["exit_code"] == 0 and (end := run["ended_at"]) and end <= start
            ]
            if prior_writers := [run for run in writers if run["started_at"] < start]:
                writer = max(
                    prior_writers, key=lambda run: (run["started_at"], run["run_id"])
                )
                is_unfinished = writer["ended_at"] is None or writer["ended_at"] > start
                if is_unfinished or writer["exit_code"]:
                    reason = "unfinished" if is_unfinished else "failed"
                    expected.append(
                        (
                            reader["run_id"],
                            table,
                            writer["run_id"],
                            reason,
                            max(success_times, default=None),
                        )
                    )
    assert expected
    assert_rows(sqltext.stale_input_runs(spark, data_dir), expected)


@pytest.fixture
def tangled_flows(tmp_path):
    rng = random.Random(4)
    jobs = [
        (project, flow, job) for project in "pq" for flow in "fg" for job in "abcdef"
    ]

    def generate_sql():
        return "insert into s.t{} select * from s.t{}; select 1 from s.t{}".format(
            *rng.choices(range(4), k=3)
        )

    def generate_job_body():
        script_job_bodies = ["type=sql\nquery=\nscript=0"] * 3
        return rng.choice(
            [
                None,
                "type=spark\nscript=0",
                f"type=sql\nquery={generate_sql()}",
                *script_job_bodies,
            ]
        )

    return write_tables(
        tmp_path,
        job_files=[
            (file_id, *rng.choice(jobs), at(days=file_id % 2), generate_job_body())
            for file_id in range(70)
        ],
        sql_scripts=[
            (script_id, "p", "0", at(days=script_id % 2), generate_sql())
            for script_id in range(3)
        ],
        flow_edges=[
            (*rng.choice(jobs), rng.choice([*"abcdefx", None])) for _ in range(30)
        ],
    )


def test_undeclared_dependencies(spark, samples, tangled_flows, tiny_blocks):
    reasons = set()
    for data_dir in (samples["sf0.01"], tangled_flows):
        scripts = brute_force.get_latest_uploads(
            read_records(data_dir, "sql_scripts"), "script_id", "project", "script_path"
        )
        lineage = {}
        for job, file in brute_force.get_latest_uploads(
            read_records(data_dir, "job_files"), "file_id", *JOB_KEY_COLUMNS
        ).items():
            if (props := brute_force.parse_properties(file["body"]) or {}).get(
                "type"
            ) == "sql":
                script = scripts.get((job[0], props.get("script")), {})
                lineage[job] = brute_force.extract_sources_and_targets(
                    props.get("query") or script.get("body")
                )
        edges = [tuple(edge.values()) for edge in read_records(data_dir, "flow_edges")]
        transitive_deps = brute_force.compute_shortest_distances(
            (edge[:3], (*edge[:2], edge[3])) for edge in edges
        )
        expected = []
        for reader, writer in set(permutations(lineage, 2)) - transitive_deps.keys():
            same_flow_reason = (
                "reversed" if (writer, reader) in transitive_deps else "unordered"
            )
            reason = same_flow_reason if reader[:2] == writer[:2] else "other_flow"
            expected += [
                (*reader, table, *writer, reason)
                for table in lineage[reader][0] & lineage[writer][1]
            ]
        assert_rows(sqltext.undeclared_dependencies(spark, data_dir), expected)
        reasons |= {row[-1] for row in expected}
    assert reasons == {"other_flow", "reversed", "unordered"}


def test_variable_resolution(spark, data_dir):
    expected = [
        (run_id, key.removeprefix("hivevar."), *brute_force.resolve(key, props))
        for run_id, props in brute_force.group_props_by_run(
            read_records(data_dir, "run_props")
        ).items()
        for key in props
        if key.startswith("hivevar.")
    ]
    assert_rows(config.variable_resolution(spark, data_dir), expected)


def test_resolves_deeply_nested_variables(spark):
    props = [
        (1, f"hivevar.v{depth}", f"<${{v{depth - 1}}}>" if depth else "$")
        for depth in range(130)
    ]
    expected = [
        (1, f"v{depth}", "ok", "<" * depth + "$" + ">" * depth, depth)
        for depth in range(130)
    ]
    assert_rows(variable_resolution(make_df(spark, "run_props", props)), expected)


def test_sql_statement_split(spark, data_dir):
    unsupported = re.compile(
        r"(?ai)(create\s+index|create\s+temporary\s+macro|lock\s+table)\b"
    )
    expected = [
        (
            script["script_id"],
            position,
            text,
            re.match("[A-Za-z]*", text)[0].upper(),
            bool(unsupported.match(text)),
        )
        for script in read_records(data_dir, "sql_scripts")
        for position, text in enumerate(brute_force.statements(script["body"]), start=1)
    ]
    assert_rows(sqltext.sql_statement_split(spark, data_dir), expected)


def test_query_fingerprints(spark, data_dir):
    runs_by_fingerprint = defaultdict(list)
    for run, props in read_runs_with_props(data_dir, "sql"):
        if props.get("query"):
            runs_by_fingerprint[brute_force.fingerprint(props["query"])].append(run)
    expected = [
        (
            fingerprint,
            len(runs),
            len({run["project"] for run in runs} - {None}),
            sum(bool(run["exit_code"]) for run in runs),
            sum(
                (
                    max((run["ended_at"] - run["started_at"]).total_seconds(), 0)
                    for run in runs
                    if run["ended_at"]
                ),
                0.0,
            ),
        )
        for fingerprint, runs in runs_by_fingerprint.items()
    ]
    assert_rows(sqltext.query_fingerprints(spark, data_dir), expected)


def test_table_lineage_and_transitive_closure(spark, data_dir):
    edges = brute_force.build_lineage_edges(read_records(data_dir, "sql_scripts"))
    assert_rows(sqltext.table_lineage(spark, data_dir), edges)
    distances = brute_force.compute_shortest_distances(edge[1:] for edge in edges)
    expected = [
        (source, target, hops, (target, source) in distances)
        for (source, target), hops in distances.items()
    ]
    assert any(in_cycle for *_, in_cycle in expected)
    assert_rows(sqltext.lineage_closure(spark, data_dir), expected)


def test_random_properties_files(spark):
    rng = random.Random(1)
    bodies = list(enumerate(generate_properties_text(rng) for _ in range(5000)))
    expected = [
        (file_id, *pair)
        for file_id, body in bodies
        for pair in (brute_force.parse_properties(body) or {}).items()
    ]
    assert_rows(
        parse_file_properties(make_df(spark, "file_id BIGINT, body STRING", bodies)),
        expected,
    )


def test_random_sql_texts(spark):
    rng = random.Random(2)
    texts = [sql_text(rng) or "" for _ in range(5000)]
    result = make_df(spark, "text STRING", zip(texts)).select(
        "text", split_statements("text"), ascii_lower(mask_constants("text"))
    )
    assert_rows(
        result,
        [
            (text, brute_force.statements(text), brute_force.fingerprint(text))
            for text in texts
        ],
    )
    assert [split_script(text) for text in texts] == [
        brute_force.statements(text) for text in texts
    ]


def test_parses_megabyte_inputs_without_truncation(spark):
    literal = "'" + "x\\';" * 300_000 + "'"
    value = "a\\tb\\\n " * 200_000
    df = make_df(
        spark,
        "file_id BIGINT, body STRING, sql STRING",
        [(1, f"key={value}", f"/*{'*' * 10**6}*/{literal};end")],
    )
    assert df.select(
        split_statements("sql"), F.length(mask_constants("sql"))
    ).first() == ([literal, "end"], 5)
    assert parse_file_properties(df).first().prop_value == "a\tb" * 200_000
