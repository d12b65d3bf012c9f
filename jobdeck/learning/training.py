"""Shared training helpers: a time-based holdout split and model persistence."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobdeck.functions.times import interval

HOLDOUT_INTERVAL = "14 DAYS"


def get_holdout_start(df: DataFrame, time_col: str) -> Column:
    """Return the start of the last two weeks of ``time_col`` as a literal. Only earlier rows are used for training."""
    return F.lit(
        df.agg((F.max(time_col) - interval(HOLDOUT_INTERVAL)).cast("string")).first()[0]
    ).cast("timestamp_ntz")


def train_and_save(
    pipeline: Pipeline, train_df: DataFrame, model_dir: str
) -> PipelineModel | None:
    """Fit, save and reload the model, so that scoring uses the saved version. Return None if ``train_df`` is empty."""
    if train_df.isEmpty():
        return None
    pipeline.fit(train_df).write().overwrite().save(model_dir)
    return PipelineModel.load(model_dir)
