"""Tests for jobs that run a user-defined transform."""

import pytest

from jobdeck.jobs import Job, RunIdentity, run_job, table_transform
from jobdeck.plans.transforms import segment_customers
from jobdeck.session import scoped_settings
from jobdeck.sources.tables import read_table, table_path
from tests.helpers import assert_rows, get_physical_plan

APPLICATION_SOURCE = """
from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import functions as F


@dataclass
class Greeting:
    text: str


def greet(people, *words, towns):
    spark = people.sparkSession
    greeting = Greeting("-".join(words))
    return people.join(towns, "town_id").select(
        F.udf(lambda name: f"{greeting.text} {name}")("name").alias("greeting"),
        "town",
        F.lit(spark.conf.get("my.a") + spark.conf.get("my.b")).alias("settings"),
        F.lit(spark.conf.get("mapred.job.name")).alias("label"),
    )


def census(spark, *words, **tables):
    name = spark.sparkContext.getLocalProperty("spark.job.description")
    return spark.range(1).select(F.lit(name).alias("name"), F.lit(" ".join([*words, *sorted(tables)])).alias("given"))


def explode(people, *words, towns):
    return people.select(F.raise_error(F.lit("bad row")).cast("string").alias("never"))
"""


@pytest.fixture
def job(tmp_path):
    (tmp_path / "app.py").write_text(APPLICATION_SOURCE)
    (tmp_path / "people.json").write_text('{"name": "Ada", "town_id": "1"}\n')
    (tmp_path / "places.tsv").write_text("town_id\ttown\n1\tBath\n")
    (tmp_path / "app.conf").write_text("my.a 1\nmy.b 1\nspark.executor.cores 4\n")
    properties = {
        "type": "spark",
        "working.dir": str(tmp_path),
        "spark.jar": "app.py",
        "spark.main.class": "greet",
        "spark.app.arguments": " good \t day",
        "spark.files": "places.tsv#towns,",
        "spark.properties.file": "app.conf",
        "sparkconf.conf": "my.b=2",
        "sparkconf.num-executors": "3",
        "input.people": "people.json",
        "output": "out",
    }
    return Job(properties, RunIdentity("p", "f", 3, 1))


def test_transform_receives_arguments_side_files_settings_and_label(
    spark, job, tmp_path
):
    run_job(spark, job).check()
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")),
        [("good-day Ada", "Bath", "12", "azk_p_f_3.1")],
    )
    assert spark.conf.get("my.a", None) is None


def test_application_supports_multiple_or_no_inputs_and_optional_name(
    spark, job, tmp_path
):
    multi_input_job = job.override(
        {
            "spark.main.class": "census",
            "spark.app.name": "head count",
            "input.more": "people.json",
        }
    )
    no_input_job = Job(
        {
            key: multi_input_job.get(key)
            for key in (
                "type",
                "working.dir",
                "spark.jar",
                "spark.main.class",
                "output",
            )
        }
    )
    for variant, expected in [
        (multi_input_job, ("head count", "good day more people towns")),
        (no_input_job, ("census", "")),
    ]:
        run_job(spark, variant).check()
        assert_rows(spark.read.parquet(str(tmp_path / "out")), [expected])


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"spark.main.class": ""}, "needs spark.main.class"),
        ({"spark.main.class": "absent"}, "absent does not exist"),
        ({"spark.jar": "absent.py"}, "absent.py does not exist"),
        ({"spark.jar": "", "spark.main.class": "no.such.module"}, "cannot be imported"),
        ({"spark.files": "absent.csv"}, "absent.csv does not exist"),
        (
            {"input.more": "people.json"},
            "greet() got multiple values for argument 'people'",
        ),
        ({"spark.main.class": "explode"}, "bad row"),
    ],
)
def test_failed_job_reports_diagnostics(spark, job, change, message):
    result = run_job(spark, job.override(change))
    assert not result.succeeded and message in result.diagnostics


@pytest.mark.parametrize(("threshold", "broadcast"), [("10MB", True), ("1b", False)])
def test_side_files_are_broadcast_only_below_threshold(
    spark, samples, threshold, broadcast
):
    data_dir = samples["sf0.001"]
    side_files = {name: table_path(data_dir, name) for name in ("nation", "region")}
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result = table_transform(
            read_table(spark, data_dir, "customer"),
            segment_customers,
            ["BUILDING", "0"],
            side_files,
        )
        assert ("BroadcastHashJoin" in get_physical_plan(result)) == broadcast
