"""Column expressions for launcher callbacks.

The ``*_struct`` expressions have ``seq`` as their first field, so ``min`` and ``max`` select a run's first and last
event of a given type. These aggregates are unaffected by duplicates and arrival order and support partial aggregation
before the shuffle, so batch reports and incremental merges can share one definition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terminal launcher states. Only FINISHED indicates success.
TERMINAL_STATES = ("FINISHED", "FAILED", "KILLED", "LOST")
FINISHED = "FINISHED"


def is_state_change() -> Column:
    return F.col("kind") == "state"


def is_terminal_event() -> Column:
    """Check whether the event is a state callback with a terminal state."""
    return is_state_change() & F.col("state").isin(*TERMINAL_STATES)


def has_app_id() -> Column:
    """Check whether the event is an info callback with a non-empty application ID."""
    return (F.col("kind") == "info") & (F.col("app_id") != "")


def app_id_struct() -> Column:
    return F.when(has_app_id(), F.struct("seq", "app_id"))


def terminal_state_struct() -> Column:
    return F.when(is_terminal_event(), F.struct("seq", "state"))


def terminal_state_ts_struct() -> Column:
    return F.when(is_terminal_event(), F.struct("seq", "state", "ts"))


def state_change_struct() -> Column:
    return F.when(is_state_change(), F.struct("seq", "state"))
