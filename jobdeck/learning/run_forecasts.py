"""Predict, at the moment a run starts, whether it will fail and how long it will take.

Features are point-in-time correct: they use only the run's own configuration and the runs that had already ended.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobdeck.config.changes import compute_config_fingerprints
from jobdeck.functions.runs import JOB_KEY_COLUMNS
from jobdeck.functions.times import seconds_between
from jobdeck.learning.training import get_holdout_start, train_and_save
from jobdeck.operators.ordered import max_agg, running, count_agg, total
from jobdeck.sources.scratch import materialize

# Priors for a job with no history, and their smoothing weights expressed as a number of runs.
PRIOR_FAILURE_RATE = 0.1
PRIOR_SECONDS = 120.0
_FAILURE_PRIOR_RUNS = 6
_DURATION_PRIOR_RUNS = 0.5

_LOG_SECONDS_RANGE = (-14.0, 20.0)
_NUM_HASH_FEATURES = 256


def predict_failures(
    decided_runs: DataFrame, props: DataFrame, model_dir: str
) -> DataFrame:
    """Train on run outcomes before the holdout period and predict a failure ``probability`` for each holdout run."""
    cutoff = get_holdout_start(decided_runs, "started_at")
    history = _with_history_features(
        decided_runs.withColumn("label", F.col("failed").cast("double")), props
    )
    job_rate = _smoothed_mean("job", F.lit(PRIOR_FAILURE_RATE), _FAILURE_PRIOR_RUNS)
    is_retry = F.col("attempt") > 0
    features = {
        "job_risk": _log_odds(job_rate),
        "setup_risk": _log_odds(_smoothed_mean("setup", job_rate, _FAILURE_PRIOR_RUNS)),
        "last_verdicts": F.format_string(
            "%s %s %s", is_retry, "job_last", "setup_last"
        ),
        "platform": F.concat_ws(" ", "cluster_id", "job_type"),
    }
    features_df = materialize(
        history.withColumns(features).select(
            "run_id", "started_at", "failed", "label", *features
        )
    )
    classifier = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=20, tol=1e-4
    )
    train_df = features_df.filter((F.col("started_at") < cutoff) & F.isnotnull("label"))
    model = train_and_save(
        Pipeline(stages=[_build_feature_hasher(features), classifier]),
        train_df,
        model_dir,
    )
    holdout_df = features_df.filter(F.col("started_at") >= cutoff)
    if model is None:
        return holdout_df.select(
            "run_id", "failed", F.lit(PRIOR_FAILURE_RATE).alias("probability")
        )
    return model.transform(holdout_df).select(
        "run_id", "failed", vector_to_array("probability")[1].alias("probability")
    )


def predict_durations(runs: DataFrame, props: DataFrame, model_dir: str) -> DataFrame:
    """Train on runs that ended before the holdout period and return ``predicted_seconds`` for each holdout run.

    The model is fit on log durations, because run times span orders of magnitude and errors are relative.
    """
    cutoff = get_holdout_start(runs, "started_at")
    seconds = F.when(
        F.col("ended_at") > F.col("started_at"),
        seconds_between("started_at", "ended_at").cast("double"),
    )
    history = _with_history_features(
        runs.withColumns({"actual_seconds": seconds, "label": F.log(seconds)}), props
    )
    job_mean = _smoothed_mean("job", F.log(F.lit(PRIOR_SECONDS)), _DURATION_PRIOR_RUNS)
    setup_mean = _smoothed_mean("setup", job_mean, _DURATION_PRIOR_RUNS)
    is_retry = F.col("attempt") > 0
    last_residual = F.zeroifnull(F.col("setup_last") - setup_mean)
    features = {
        "job_mean": job_mean,
        "setup_mean": setup_mean,
        "last_surprise": last_residual,
        "retry_surprise": F.when(is_retry, last_residual).otherwise(0.0),
        "kind": F.format_string("%s %s", "job_type", is_retry),
        "weekday": F.weekday("started_at").cast("string"),
    }
    selected_columns = [
        "run_id",
        "started_at",
        "ended_at",
        "actual_seconds",
        "label",
        *features,
    ]
    features_df = materialize(history.withColumns(features).select(selected_columns))
    train_df = features_df.filter((F.col("ended_at") < cutoff) & F.isnotnull("label"))
    regression = LinearRegression(regParam=0.01, solver="normal")
    model = train_and_save(
        Pipeline(stages=[_build_feature_hasher(features), regression]),
        train_df,
        model_dir,
    )
    holdout_df = features_df.filter(F.col("started_at") >= cutoff)
    scored_df = (
        model.transform(holdout_df)
        if model
        else holdout_df.withColumn("prediction", F.col("setup_mean"))
    )
    lower_bound, upper_bound = map(F.lit, _LOG_SECONDS_RANGE)
    predicted_seconds = F.exp(
        F.least(F.greatest("prediction", lower_bound), upper_bound)
    )
    return scored_df.select(
        "run_id", "actual_seconds", predicted_seconds.alias("predicted_seconds")
    )


def compute_prior_run_stats(
    runs: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """For each run, return the count, sum and last ``label`` of the runs in its group that ended before it started."""
    # Never date a result before its run's start, or clock skew could leak a run's own label into its features.
    result_events = runs.filter("label IS NOT NULL AND ended_at IS NOT NULL").select(
        *keys, "run_id", F.greatest("started_at", "ended_at").alias("at"), "label"
    )
    start_events = runs.select(*keys, "run_id", F.col("started_at").alias("at"))
    is_result = F.col("label").isNotNull()
    timeline = start_events.unionByName(
        result_events, allowMissingColumns=True
    ).withColumn("is_result", is_result)
    running_aggs = {
        "count": count_agg(is_result),
        "sum": total("label"),
        "last": max_agg(F.when(is_result, F.struct("at", "run_id", "label"))),
    }
    return (
        running(timeline, keys, ["at", "is_result", "run_id"], before=running_aggs)
        .filter("NOT is_result")
        .withColumn("last", F.col("last.label"))
        .select(
            "run_id", *[F.col(name).alias(f"{prefix}_{name}") for name in running_aggs]
        )
    )


def _with_history_features(labelled_runs: DataFrame, props: DataFrame) -> DataFrame:
    """Add prior-run statistics per ``job`` and per ``setup`` (the same job with the same config fingerprint)."""
    runs = materialize(
        labelled_runs.join(compute_config_fingerprints(props), "run_id", "left")
    )
    job_stats = compute_prior_run_stats(runs, JOB_KEY_COLUMNS, "job")
    setup_stats = compute_prior_run_stats(
        runs, [*JOB_KEY_COLUMNS, "fingerprint"], "setup"
    )
    return runs.join(job_stats, "run_id").join(setup_stats, "run_id")


def _smoothed_mean(prefix: str, prior: Column, prior_weight: float) -> Column:
    return (F.col(f"{prefix}_sum") + prior * prior_weight) / (
        F.col(f"{prefix}_count") + prior_weight
    )


def _log_odds(rate: Column) -> Column:
    epsilon = 1e-9
    return F.log((rate + epsilon) / (1 - rate + epsilon))


def _build_feature_hasher(features: dict[str, Column]) -> FeatureHasher:
    return FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
