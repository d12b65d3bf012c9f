"""Generators for small random tables with many ties, nulls, duplicates, hot keys and malformed strings.

All data is synthetic, including passwords and corrupted bodies. Timestamps use coarse increments so that ties and
adjacent intervals are common.
"""

import json
import random
from datetime import datetime, timedelta

from tests.helpers import at

_PROJECTS = ["p", "p", "p", "null", None, "Ünï code"]
_FLOWS = ["f", "f", "f", "g", None]
_JOBS = ["a", "a", "a", "b", "c", "d", "e"]
_STATES = [
    "UNKNOWN",
    "CONNECTED",
    "RUNNING",
    "RUNNING",
    "FINISHED",
    "FINISHED",
    "FAILED",
    "KILLED",
    "LOST",
    "finished",
]
_SIZES = [
    "64M",
    "1g",
    "1025m",
    "2G",
    "0002G",
    "4096",
    "1.5G",
    "",
    " 1G",
    "1G\n",
    "8589934592G",
    "9223372036854775807",
]
_SECRETS = ["", "made.up", "made$1up", "*", "up, x", "pass"]

_PROPERTIES = {
    "query": [
        "",
        " ",
        "SELECT ${x}, ${nope} FROM t WHERE a IN (1, 2,3)",
        "set hivevar:nope=1; select ${nope} -- 7",
    ],
    "script": ["", "s0.sql", "s1.sql", "s1.sql", "absent.sql"],
    "Xms": _SIZES[:6] + _SIZES,
    "Xmx": _SIZES[:6] + _SIZES,
    "db.url": [
        "",
        "jdbc:x2://Host.example:1/db;a=b",
        "jdbc:x://h",
        "jdbc:x://h:123456/d",
        "jdbc:x://h/?a",
        "h:1",
    ],
    "user.name": ["", "u", " "],
    "passowrd": _SECRETS,
    "password": _SECRETS,
    "working.dir": ["", "/w", "/w/"],
    "spark.jar": ["", "a.jar", "/b,c.jar", " a.jar "],
    "spark.main.class": ["", "Main"],
    "spark.properties.file": ["", "x.conf", "/x.conf"],
    "spark.master": ["", "local"],
    "spark.app.name": ["", "name"],
    "spark.files": ["", ",", "a,,/b, a", "\tc"],
    "spark.app.arguments": ["", " \t", ' a\n"b c" ', "a\u00a0b"],
    "classpath": ["a, b", ""],
    "global.classpaths": ["b,c"],
    "sparkconf.executor-memory": [
        "2G",
        "2g",
        "1000m",
        "4096M",
        "0M",
        "2GB",
        "1234567890M",
    ],
    "sparkconf.a": ["", "1"],
    "sparkconf.a b": ["2"],
    "sparkconf.": ["x"],
    "params.--silent": [""],
    "hivevar.x": [
        "2025-03-01",
        "2025-03-02",
        "${y}",
        "$",
        "${hiveconf:h}/$1\\",
        "${x}",
    ],
    "hivevar.y": ["${x}{z}", "${hivevar:z}${z}", "${env:HOME}$_", "plain"],
    "hivevar.z": ["", "${${x}}", "z", "z\nz"],
    "hivevar.": ["${z}"],
    "hivevar.\U0001f600": ["astral"],
    "hivevar.\uff5e": ["wide"],
    "hiveconf.h": ["${z}", "1"],
    "HiveVar.x": ["1"],
    "hivevar": ["1"],
    "XMZ": ["1"],
    "scr\u0130pt": ["1"],
}

_SQL_PIECES = [
    *[
        "insert into ",
        "INSERT  OVERWRITE\nTABLE ",
        "create table if not exists ",
        "insert into table ",
    ]
    * 2,
    *[
        "CREATE\tINDEX",
        "lock table",
        "create temporary macros",
        " from ",
        " JOIN ",
        "éfrom ",
        "_from ",
    ],
    *[
        f"{verb} s.t{number} "
        for verb in (" insert into", " from", " join")
        for number in range(6)
    ]
    * 2,
    *[
        "`S`.`T1` ",
        "t3 ",
        "'a;b'",
        '"\\""',
        "'--'",
        "`;`",
        "/* ; ' */",
        "-- ' ;\n",
        "/**/",
        "12",
        " 1_2 ",
        "É",
        ", ",
    ],
    *[
        "${x}",
        "${hivevar:q}",
        "${hiveconf:h}",
        " SET hivevar:q =",
        " set h=",
        "reset h=",
        "${a-b}",
    ],
    *[";", ";", ";", " ", "\r\n", "\x0b", "-", "/", "*", "\\", "?"],
]
_UNBALANCED_DELIMITERS = ["'", '"', "`", "/*", "--"]

_FILE_PIECES = [
    *[
        "Xms",
        "Xmx",
        "hivevar.x",
        "user.name",
        "64M",
        "2G",
        "${flow.day}",
        "password",
        "é",
        "\u2028",
        "u",
    ],
    *[
        "=",
        "=",
        " = ",
        ":",
        " ",
        "\t",
        "\f",
        "#",
        "!",
        "\n",
        "\n",
        "\n",
        "\n",
        "\r",
        "\r\n",
        "\n  ",
    ],
    *[
        "\\",
        "\\\\",
        "\\\n",
        "\\t",
        "\\=",
        "\\ ",
        "\\u0041",
        "\\ud83d\\ude00",
        "\\u00",
        "\nXms=1g\n",
        "\nuser.name u\n",
    ],
]

_MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    '[{"finalAppStatus":"FAILED"}]',
    "<html>502</html>",
    '{"finalAppStatus":"FAILED"',
    '{"finalAppStatus":"FAILED"} trailing',
    '{"finalAppStatus":"FAILED"},{"appState":"1"}',
    '{"finalAppStatus":"FAILED"}]',
    "{'finalAppStatus':'FAILED'}",
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    runs = _generate_runs(rng)
    run_ids = [run["run_id"] for run in runs] + [-5, 9001]
    return {
        "runs": runs,
        "run_props": _add_duplicates(rng, _generate_props(rng, run_ids)),
        "prop_fallbacks": [
            ("sql", "db.url", "jdbc:x://system/db", None),
            ("sql", "user.name", "", "etl"),
            ("sql", "Xms", None, ""),
            ("spark", "spark.master", None, "yarn"),
            ("spark", "db.url", "", None),
        ],
        "memory_limits": [("c0", "1G", "2048m"), ("c1", None, "lots")],
        "launcher_events": _add_duplicates(rng, _events(rng, run_ids)),
        "app_reports_raw": _add_duplicates(rng, _generate_reports(rng)),
        "job_logs": _add_duplicates(
            rng, _generate_logs(rng, run_ids[:40] + run_ids[-2:])
        ),
        "cluster_apps": _add_duplicates(rng, _generate_apps(rng, runs)),
        "job_files": [
            (
                file_id,
                "p",
                rng.choice("fg"),
                rng.choice(_JOBS),
                _time(rng),
                generate_properties_text(rng),
            )
            for file_id in range(120)
        ],
        "sql_scripts": [
            (
                script_id,
                "p",
                f"s{rng.choice([0, 1, script_id])}.sql",
                _time(rng),
                sql_text(rng),
            )
            for script_id in range(120)
        ],
        "flow_edges": _add_duplicates(rng, _generate_edges(rng)),
        "failure_labels": [
            (_make_app_id(index), rng.choice(["memory", "network"]))
            for index in range(0, 150, 2)
        ],
        "warehouse_columns": [
            (f"s.t{index % 4}", index, f"c;{index}", None, False) for index in range(9)
        ]
        * 2,
        **_generate_warehouse_tables(rng),
    }


def sql_text(rng: random.Random) -> str | None:
    fragments = _SQL_PIECES + (_UNBALANCED_DELIMITERS if rng.random() < 0.4 else [])
    return _maybe_null(rng, "".join(rng.choices(fragments, k=rng.randrange(30))))


def generate_properties_text(rng: random.Random) -> str | None:
    return _maybe_null(rng, "".join(rng.choices(_FILE_PIECES, k=rng.randrange(20))))


def _maybe_null(rng, value, null_probability=0.08):
    return None if rng.random() < null_probability else value


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 40
    rng.shuffle(rows)
    return rows


def _time(rng) -> datetime:
    return at(
        days=rng.choice([0, 0, 0, 0, 1, 8, 40]),
        minutes=15 * rng.randrange(12),
        microseconds=rng.choice([0, 0, 0, 1]),
    )


def _generate_duration(rng) -> timedelta:
    return timedelta(
        seconds=rng.choice([-900, 0, 0.5, 30, 60, 120, 900, 900, 1800, 3600, 9000])
    )


def _make_app_id(index: int) -> str:
    return f"application_{index % 3}_{index}"


def _generate_runs(rng):
    runs = []
    for run_id in rng.sample(range(60_000), 600):
        is_hot_key = rng.random() < 0.35
        exec_id = 0 if is_hot_key else rng.randrange(1, 60)
        started_at = (
            _time(rng) if exec_id % 4 < 3 else at(minutes=15 * rng.randrange(12))
        )
        runs.append(
            {
                "run_id": run_id,
                "project": "p" if is_hot_key else rng.choice(_PROJECTS),
                "flow_id": "f" if is_hot_key else rng.choice(_FLOWS),
                "job_id": rng.choice(_JOBS),
                "exec_id": exec_id,
                "attempt": rng.choice([0] * (12 if is_hot_key else 2) + [1, 2]),
                "job_type": rng.choice(
                    ["sql", "sql", "sql", "spark", "spark", "spark", "command"]
                ),
                "cluster_id": "c0" if is_hot_key else rng.choice(["c0", "c1", "c2"]),
                "submit_user": rng.choice([None, "", "u1", "U1"]),
                "started_at": started_at,
                "ended_at": _maybe_null(
                    rng, started_at + _generate_duration(rng), 0.04
                ),
                "exit_code": rng.choice([0, 0, 1, -1, None]),
            }
        )
    return runs


def _generate_props(rng, run_ids):
    return [
        (run_id, key, rng.choice(values))
        for run_id in run_ids
        if rng.random() < 0.9
        for key, values in _PROPERTIES.items()
        if rng.random() < 0.7
    ]


def _events(rng, run_ids):
    events = []
    for index, run_id in enumerate(run_ids):
        count = 300 if index == 0 else rng.randrange(9)
        for seq in rng.sample(range(1, count + 4), count):
            ts = _time(rng) if rng.random() < 0.2 else at(minutes=15 * rng.randrange(7))
            state = rng.choice(_STATES[:4] if index == 0 and seq < 250 else _STATES)
            app_id = rng.choice(
                [
                    None,
                    "",
                    _make_app_id(0),
                    _make_app_id(rng.randrange(170)),
                    _make_app_id(run_id % 170),
                    _make_app_id(run_id % 170),
                ]
            )
            received_at = ts + timedelta(minutes=rng.choice([0, 10, 15, 3000]))
            events.append(
                (
                    run_id,
                    seq,
                    ts,
                    rng.choice(["info", "state", "state", "State"]),
                    state,
                    app_id,
                    received_at,
                )
            )
    return events


def _generate_reports(rng):
    def generate_body():
        report = {
            "nested": {"finalAppStatus": "SUCCEEDED"},
            "appState": rng.choice(["FINISHED", "", None, 7, True, [1, {"a": "b"}]]),
            "finalAppStatus": rng.choice(
                [
                    "SUCCEEDED",
                    "SUCCEEDED",
                    "FAILED",
                    "FAILED",
                    "KILLED",
                    "succeeded",
                    "",
                    None,
                ]
            ),
            "diagnosticsInfo": rng.choice(
                [
                    "",
                    " \n\t",
                    "\r\n Lost  node 12 \r\n\tat x",
                    "Lost node 3",
                    'é,"\\\t',
                    None,
                ]
            ),
            "FINALAPPSTATUS": "KILLED",
        }
        fields = {key: value for key, value in report.items() if rng.random() < 0.9}
        return rng.choice(["", "\n "]) + json.dumps(
            fields, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )

    return [
        (
            _make_app_id(index),
            rng.choice(_MALFORMED_BODIES) if rng.random() < 0.3 else generate_body(),
            fetch_no,
            _time(rng),
        )
        for index in range(150)
        for fetch_no in rng.sample(range(99), 60 if index == 0 else rng.randrange(4))
    ]


def _generate_logs(rng, run_ids):
    messages = [
        "",
        " padded 12 ",
        "step 7 of 31",
        "args=[-p, made.up, -p, , password=x;password=] madeXup made$1up",
        "INFO Client: Application report for application_1_1 (state: RUNNING)",
        "INFO Client: Application report for application_0_0 (state: A_1) INFO Client: Application report for x",
        "INFO Client: Application report for application_1_ (state: RUNNING)",
    ]
    unstructured_lines = [
        None,
        "",
        "\tat frame",
        "2025-02-30 01:00:00.000 ERROR x",
        "2025-03-09 02:00:00.000 ERROR",
        *messages,
    ]

    def generate_line():
        if rng.random() < 0.35:
            return rng.choice(unstructured_lines)
        logged_at = at(
            minutes=rng.choice([29, 29, 1349]),
            seconds=30 * rng.randrange(12),
            milliseconds=rng.choice([0, 0, 1]),
        )
        level = rng.choice(["INFO", "INFO", "WARN", "WARN", "WARN", "ERROR", "warn"])
        return (
            f"{logged_at.isoformat(' ', 'milliseconds')} {level} {rng.choice(messages)}"
        )

    return [
        (run_id, line_no * (10**9 if index == 0 else 1), generate_line())
        for index, run_id in enumerate(run_ids)
        for line_no in rng.sample(
            range(-3, 900), 500 if index == 0 else rng.randrange(50)
        )
    ]


def _generate_apps(rng, runs):
    apps = []
    for index in range(400):
        run = rng.choice(runs)
        label = f"azk_{run['project'] or 'null'}_{run['flow_id'] or 'null'}_{run['exec_id']}.{run['attempt']}"
        submitted_at = rng.choice(
            [run["started_at"], run["ended_at"] or _time(rng), _time(rng)]
        )
        started_at = submitted_at + _generate_duration(rng)
        timestamps = (
            submitted_at,
            _maybe_null(rng, started_at),
            _maybe_null(rng, started_at + _generate_duration(rng), 0.02),
        )
        usage = (
            _maybe_null(rng, rng.choice([0, 0, 5, 70])),
            _maybe_null(rng, 900),
            _maybe_null(rng, rng.choice([500, 900, 1024, 1844])),
        )
        apps.append(
            (
                _make_app_id(index),
                run["cluster_id"],
                rng.choice([label] * 5 + [None, "", "other"]),
                None,
                *timestamps,
                *usage,
            )
        )
    return apps


def _generate_edges(rng):
    edges = [
        ("p", "f", job, upstream) for job, upstream in ["ba", "cb", "ca", "dc", "ed"]
    ] + [("p", "f", "a", None)]
    edges += [
        ("p", "long", f"j{index}", f"j{index - 1}" if index else None)
        for index in range(35)
    ]
    for project, flow in [
        ("p", "g"),
        ("null", "f"),
        ("Ünï code", "f"),
        ("Ünï code", "g"),
    ]:
        edges += [
            (
                project,
                flow,
                rng.choice("abcdefg"),
                rng.choice([*"abcdefg", "", "ghost", None]),
            )
            for _ in range(9)
        ]
    return edges


def _generate_warehouse_tables(rng):
    def pick(*values):
        return _maybe_null(rng, rng.choice(values))

    def generate_date():
        return pick(
            *map(
                datetime.fromisoformat,
                [
                    "1995-12-31 23:59",
                    "1996-01-01",
                    "1997-06-15",
                    "1998-01-01",
                    "2001-09-01",
                ],
            )
        )

    def generate_line_item():
        amounts = (
            pick(1.0, 45.0, 50.0),
            pick(100.5, 7.25),
            pick(0.0, 0.25, 1.0, 1.5, -0.5),
            pick(0.0, 0.125),
        )
        keys = (rng.randrange(130), pick(*range(35)), pick(*range(25)), pick(1, 2, 3))
        return (
            *keys,
            *amounts,
            pick("R", "R", "r", "N", ""),
            pick("O", "F"),
            generate_date(),
        )

    def generate_event(event_id):
        props = pick(
            '{"k": 50}',
            '{"k": "49.5"}',
            '{"k": 0}',
            '{"k": "many"}',
            '{"j": {"k": 1}}',
            '{"k": 7',
            "",
            "[]",
        )
        ts = pick(
            at(hours=1),
            at(hours=13, minutes=30),
            at(hours=13),
            at(days=1, hours=22, minutes=30),
            at(days=6),
        )
        return (
            event_id,
            ts,
            pick(1, 2, 3),
            pick("error", "Error", "view", ""),
            pick(1.5, 0.0, -4.0),
            props,
        )

    balances = (999.99, 1000.0, 1000.01, -5.0)
    nation_keys = (0, 1, 2, 3, 7, 30)
    return {
        "region": [(0, "NORTH"), (1, "SOUTH")],
        "nation": [(0, "A", 0), (1, "B", 1), (2, "B", 1), (7, "C", 9)],
        "customer": [
            (
                key,
                pick("Customer", ""),
                pick(*nation_keys),
                pick(*balances),
                pick("BUILDING", "BUILDING ", "building"),
            )
            for key in range(60)
        ],
        "supplier": [
            (
                key,
                pick("Supplier", " padded ", "", "é"),
                pick(*nation_keys),
                pick(*balances),
            )
            for key in range(22)
        ],
        "part": [
            (
                key,
                pick("red bolt", " red  red ", "", "Red"),
                pick("B1", "B2"),
                None,
                None,
                None,
            )
            for key in range(30)
        ],
        "orders": [
            (
                key,
                pick(*range(70)),
                pick("O", "O", "F", "o", "", "a/b=c", "1"),
                pick(99999.99, 1e5, 1e21),
                generate_date(),
                None,
            )
            for key in range(120)
        ],
        "lineitem": _add_duplicates(rng, [generate_line_item() for _ in range(600)]),
        "events": _add_duplicates(
            rng, [generate_event(event_id) for event_id in range(200)]
        ),
    }
