import pytest

from jobdeck.session import scoped_settings
from tests.helpers import SMALL_BLOCK_SETTINGS


@pytest.fixture
def crowded(spark):
    """Configure Spark so that small inputs span many Arrow batches and exercise the skew-handling code paths."""
    settings = {
        **SMALL_BLOCK_SETTINGS,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with scoped_settings(spark, settings):
        yield
