"""Fetch application reports from the cluster's history service, running the requests on the executors."""

import time
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobdeck.sources.scratch import materialize
from jobdeck.sources.shipping import ship_library
from jobdeck.sources.tables import SCHEMAS, append_rows, replace_table

# The default base URL, and the endpoint that returns the report for an application ID.
DEFAULT_SERVICE_URL = "http://localhost:8188"
REPORT_PATH = "/ws/v1/applicationhistory/apps/"

_RETRYABLE_STATUSES = {HTTPStatus.TOO_MANY_REQUESTS, *range(500, 600)}
_RESPONSE_SCHEMA = SCHEMAS["app_reports_raw"]


@dataclass(frozen=True)
class HistoryService:
    """Client for the history service at ``url``, limited to ``connections`` concurrent requests."""

    url: str = DEFAULT_SERVICE_URL
    connections: int = 8
    attempts: int = 3
    timeout_seconds: float = 30
    backoff_seconds: float = 0.5
    batch_size: int = 20_000
    failures_in_a_row: int = 20

    def fetch(self, requests_df: DataFrame, output_dir: str) -> DataFrame:
        """Fetch each ``app_id`` in ``requests_df`` and return the ``fetched_reports`` table under ``output_dir``.

        Responses carry their request's ``fetch_no`` and are written in batches of about ``batch_size``. Requests with
        no response are listed in ``unanswered`` under ``output_dir``, and calling again retries only those.
        """
        spark = requests_df.sparkSession
        path = f"{output_dir}/fetched_reports"

        def read_responses() -> DataFrame:
            return spark.read.schema(_RESPONSE_SCHEMA).parquet(path)

        ship_library(spark)
        append_rows(spark.createDataFrame([], _RESPONSE_SCHEMA).limit(0), path)
        pending_df = materialize(
            requests_df.select("app_id", "fetch_no").join(
                read_responses(), ["app_id", "fetch_no"], "anti"
            )
        )
        num_batches = -(-pending_df.count() // self.batch_size)
        for batch_index in range(num_batches):
            batch_df = pending_df.filter(
                F.pmod(F.xxhash64("app_id"), F.lit(num_batches)) == batch_index
            )
            append_rows(
                batch_df.repartition(self.connections, "app_id").mapInArrow(
                    self._fetch_batches, _RESPONSE_SCHEMA
                ),
                path,
            )
        replace_table(
            pending_df.join(read_responses(), ["app_id", "fetch_no"], "anti"),
            f"{output_dir}/unanswered",
        )
        return read_responses()

    def report(self, app_id: str) -> str:
        """Return the response body, even for an HTTP error. Retry on HTTP 429, 5xx and network errors.

        A network error on the final attempt is raised, so that it is not stored as a response.
        """
        for attempt in range(1, self.attempts + 1):
            try:
                return self.request(app_id)
            except HTTPError as error:
                if attempt == self.attempts or error.code not in _RETRYABLE_STATUSES:
                    return error.read().decode(errors="replace")
            except (OSError, HTTPException):
                if attempt == self.attempts:
                    raise
            time.sleep(self.backoff_seconds * 2 ** (attempt - 1))

    def request(self, app_id: str) -> str:
        """Send a single request. Subclasses can override this to add authentication."""
        report_url = self.url.rstrip("/") + REPORT_PATH + quote(app_id, safe="")
        with urllib.request.urlopen(
            report_url, timeout=self.timeout_seconds
        ) as response:
            return response.read().decode(errors="replace")

    def _fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Fetch a partition's reports. After ``failures_in_a_row`` failures, assume an outage and skip the rest."""
        fields = {
            "app_id": pa.string(),
            "body": pa.string(),
            "fetch_no": pa.int64(),
            "fetched_at": pa.timestamp("us"),
        }
        consecutive_failures = 0
        for batch in batches:
            responses = []
            for row in batch.to_pylist():
                if consecutive_failures == self.failures_in_a_row:
                    break
                try:
                    body, consecutive_failures = self.report(row["app_id"]), 0
                except (OSError, HTTPException):
                    consecutive_failures += 1
                else:
                    responses.append(
                        {
                            **row,
                            "body": body,
                            "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                        }
                    )
            yield pa.RecordBatch.from_pylist(responses, pa.schema(fields))
