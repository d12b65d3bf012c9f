"""Column expressions for parsing the history service's application reports and deriving run outcomes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobdeck.functions.callbacks import FINISHED
from jobdeck.functions.values import ColumnOrName, as_column

# Schema of the report fields to parse, and the finalAppStatus values that indicate success and failure.
REPORT_FIELDS = "appState STRING, finalAppStatus STRING, diagnosticsInfo STRING"
SUCCEEDED = "SUCCEEDED"
FAILED_STATUSES = ("FAILED", "KILLED")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_report(body: ColumnOrName) -> Column:
    """Parse the top-level ``REPORT_FIELDS`` into a struct. Return null unless the body is exactly one JSON object.

    Spark stops reading after the first JSON value and ignores trailing content. To detect it, the body is wrapped
    in an array and followed by a sentinel element containing the body's hash. The sentinel is the second and last
    element only if the body is a single complete value.
    """
    body = as_column(body)
    sentinel = F.xxhash64(body).cast("string")
    wrapped_json = F.concat(
        F.lit("["), body, F.lit(',{"appState":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(
        wrapped_json, f"ARRAY<STRUCT<{REPORT_FIELDS}>>", _STRICT_JSON_OPTIONS
    )

    def extract_valid_report(values: Column) -> Column:
        return F.when(
            (F.size(values) == 2) & (F.get(values, 1)["appState"] == sentinel),
            F.get(values, 0),
        )

    # Bind the array to a lambda variable so that the JSON is parsed only once.
    return F.when(
        body.rlike(r"\A[ \t\r\n]*\{"),
        F.get(F.transform(F.array(parsed), extract_valid_report), 0),
    )


def is_conclusive_status(final_status: ColumnOrName) -> Column:
    """Check whether the status indicates success or failure. Return false for null or ``UNDEFINED``."""
    return F.coalesce(
        as_column(final_status).isin(SUCCEEDED, *FAILED_STATUSES), F.lit(False)
    )


def _launcher_succeeded() -> Column:
    return F.col("terminal_state") == FINISHED


def _report_succeeded() -> Column:
    return F.col("final_status") == SUCCEEDED


def success() -> Column:
    """Return the scheduler's success flag: a report can override a failure but not a success. Null until the run ends."""
    has_ended = F.col("terminal_state").isNotNull()
    return F.when(
        has_ended, _launcher_succeeded() | F.coalesce(_report_succeeded(), F.lit(False))
    )


def strict_success() -> Column:
    """Return the success flag, giving the report (if any) precedence over the launcher. Null until the run ends."""
    return F.when(
        F.col("terminal_state").isNotNull(),
        F.coalesce(_report_succeeded(), _launcher_succeeded()),
    )


def conflict() -> Column:
    """Check whether the launcher and report outcomes are both known and disagree."""
    return F.coalesce(_launcher_succeeded() != _report_succeeded(), F.lit(False))
