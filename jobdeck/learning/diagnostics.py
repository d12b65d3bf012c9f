"""Classify and cluster failed applications by their diagnostics.

Tokenization drops numbers, so messages from the same template always produce the same features.
"""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobdeck.functions.values import extract_all_matches, mask_digits
from jobdeck.history.reports import get_failed_apps
from jobdeck.learning.training import get_holdout_start, train_and_save
from jobdeck.sources.scratch import materialize
from jobdeck.sources.tables import replace_table

log = logging.getLogger(__name__)

MAX_GROUPS = 40

_NUM_HASH_FEATURES = 1 << 12
_WORD_PATTERN = r"\p{L}++(?:[./_]\p{L}++)*+"
_STACK_FRAME_PATTERN = r"(?m)^[ \t]*+at [\w.$#]++\(.*"


def classify_causes(
    raw_reports: DataFrame, labels: DataFrame, output_dir: str
) -> DataFrame:
    """Train on labels before the hold-out period and return a ``predicted_cause`` for each failed application.

    Saves ``model`` and ``accuracy``, the model's score on the hold-out set, under ``output_dir``.
    """
    is_before_holdout = F.col("fetched_at") < get_holdout_start(
        raw_reports, "fetched_at"
    )
    split = (
        F.when(F.isnull("cause"), "unlabelled")
        .when(is_before_holdout, "train")
        .otherwise("test")
    )
    apps = materialize(
        _tokenize_failures(raw_reports)
        .join(labels, "app_id", "left")
        .withColumn("split", split)
    )
    stages = [
        StringIndexer(
            inputCol="cause", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ),
        NaiveBayes(smoothing=0.1),
    ]
    model = train_and_save(
        Pipeline(stages=stages), apps.filter("split = 'train'"), f"{output_dir}/model"
    )
    if model is None:
        return apps.select(
            "app_id", "split", F.lit(None).cast("string").alias("predicted_cause")
        )
    cause = F.lit(model.stages[0].labels)[F.col("prediction").cast("int")]
    predictions = model.transform(apps.withColumnRenamed("cause", "given")).withColumn(
        "predicted_cause", cause
    )
    is_correct = (F.col("predicted_cause") == F.col("given")).cast("int")
    metrics = predictions.filter("split = 'test'").agg(
        F.count("*").alias("test_rows"), F.avg(is_correct).alias("accuracy")
    )
    log.info(
        "on %s held-out labels the accuracy is %s",
        *replace_table(metrics, f"{output_dir}/accuracy").first(),
    )
    return predictions.select("app_id", "split", "predicted_cause")


def cluster_failures(raw_reports: DataFrame) -> DataFrame:
    """Cluster failed applications into at most ``MAX_GROUPS`` groups using k-means on their tokenized diagnostics."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=_NUM_HASH_FEATURES
    )
    normalizer = Normalizer(inputCol="counts", outputCol="features")
    apps = materialize(
        normalizer.transform(
            hashing_tf.transform(_tokenize_failures(raw_reports))
        ).select("app_id", "features")
    )
    # Deduplicate feature vectors so that one frequent failure does not dominate the centroids.
    distinct_features = materialize(apps.select("features").distinct())
    if distinct_features.count() < 2:
        return apps.select(
            "app_id",
            F.lit(0).alias("group_id"),
            F.lit(apps.count()).cast("bigint").alias("group_size"),
        )
    model = KMeans(k=MAX_GROUPS, predictionCol="group_id", maxIter=10, seed=1).fit(
        distinct_features
    )
    assignments = materialize(model.transform(apps).drop("features"))
    group_sizes = assignments.groupBy("group_id").agg(F.count("*").alias("group_size"))
    # Safe to broadcast: group_sizes has at most MAX_GROUPS rows.
    return assignments.join(F.broadcast(group_sizes), "group_id").select(
        "app_id", "group_id", "group_size"
    )


def _tokenize_failures(raw_reports: DataFrame) -> DataFrame:
    return (
        get_failed_apps(raw_reports)
        .filter("diagnostics != ''")
        .select("app_id", "fetched_at", _extract_weighted_words().alias("words"))
    )


def _extract_weighted_words() -> Column:
    """Extract distinct words, weighted by repetition: highest for the first line, lowest for stack frames."""
    text = F.lower(mask_digits("diagnostics"))
    first_line = F.regexp_extract(text, r"\S[^\n]*", 0)
    messages = F.regexp_replace(text, _STACK_FRAME_PATTERN, "")
    return F.concat(
        *[
            F.array_distinct(extract_all_matches(part, _WORD_PATTERN))
            for part in (first_line, messages, text)
        ]
    )
