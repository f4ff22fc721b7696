"""Call the remote air pollution API in parallel from the executors.

A transport is any picklable callable that takes a request (a row of the request table,
as a dict) and an attempt number, and returns a `FetchResponse`.
"""

import datetime as dt
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazemill.schemas import RESPONSE, to_ddl

ENDPOINT_SETTING = "spark.hazemill.endpoint"
API_KEY_VARIABLE = "HAZEMILL_API_KEY"
FIRST_ERROR_STATUS = 400
_REQUEST_COLUMNS = ("request_id", "location", "range_start", "range_end")

# Workers flush buffered responses to Spark once the bodies total this many characters.
_BUFFER_CHARS = 16 << 20

# Requests may include recorded responses, so limit how much of a batch is converted to Python objects at once.
_SLICE_BYTES = 1 << 20


class ConfigurationError(RuntimeError):
    """Raised when misconfiguration prevents any call from succeeding. Unlike other transport errors, fails the job."""


class FetchResponse(NamedTuple):
    """The result of one API call. `status` is None if the service did not respond.

    For a response replayed from a log, `logged` holds the originally logged columns.
    """

    status: int | None
    body: str | None = None
    logged: dict | None = None

    @property
    def failed(self) -> bool:
        return self.status is None or self.status >= FIRST_ERROR_STATUS


# A transport returns None if it cannot make the attempt at all.
Transport = Callable[[dict, int], FetchResponse | None]


@dataclass(frozen=True)
class FetchPolicy:
    """Retry, rate limit and concurrency settings for API calls.

    `calls_per_minute` is the job-wide rate limit, including retries. It is split
    evenly across `workers` tasks (one per core by default).
    """

    attempts: int = 2
    retry_wait_seconds: float = 0.0
    calls_per_minute: float | None = None
    workers: int | None = None

    def __post_init__(self):
        if self.attempts < 1:
            raise ValueError("a request needs at least one attempt")
        if self.calls_per_minute is not None and self.calls_per_minute <= 0:
            raise ValueError("calls_per_minute must be positive")


@dataclass(frozen=True)
class HttpTransport:
    """Fetch data for one site and time range from a history endpoint over HTTPS.

    The API key is read from the executor's environment on each call, so it never appears
    in a serialized task, query plan, column or log.
    """

    endpoint: str
    timeout_seconds: float = 60.0

    def __post_init__(self):
        if not self.endpoint.startswith("https://"):
            raise ValueError(
                "the endpoint must use https, because requests carry the API key"
            )

    def __call__(self, request: dict, attempt: int) -> FetchResponse:
        if API_KEY_VARIABLE not in os.environ:
            raise ConfigurationError(f"{API_KEY_VARIABLE} is not set on the executors")
        # Query parameter names are defined by the history endpoint.
        params = {
            "lat": request["latitude"],
            "lon": request["longitude"],
            "start": request["range_start"],
            "end": request["range_end"],
            "appid": os.environ[API_KEY_VARIABLE],
        }
        url = f"{self.endpoint}?{urllib.parse.urlencode(params)}"
        try:
            response = urllib.request.urlopen(url, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            body = response.read().decode("utf-8", errors="replace")
        # Redact the API key, since error pages may echo the request URL.
        return FetchResponse(
            response.status,
            body.replace(urllib.parse.quote_plus(params["appid"]), "[key]"),
        )


def get_configured_transport(spark: SparkSession) -> HttpTransport:
    """Return a transport for the endpoint set in the session config."""
    endpoint = spark.conf.get(ENDPOINT_SETTING, None)
    if not endpoint:
        raise ConfigurationError(
            f"set {ENDPOINT_SETTING} to the address of the service's history call"
        )
    return HttpTransport(endpoint)


def get_recorded_requests(
    responses: DataFrame, max_attempts: int = FetchPolicy.attempts
) -> DataFrame:
    """Return each logged request with its first `max_attempts` responses, for use with `replay_transport`."""
    window = Window.partitionBy("request_id").orderBy("fetched_at", "response_id")
    attempts_df = responses.withColumn("attempt", F.row_number().over(window)).where(
        F.col("attempt") <= max_attempts
    )
    recorded = F.sort_array(F.collect_list(F.struct("attempt", *RESPONSE))).alias(
        "recorded"
    )
    request_columns = [
        F.col("recorded")[0][name].alias(name) for name in _REQUEST_COLUMNS
    ]
    return (
        attempts_df.groupBy("request_id")
        .agg(recorded)
        .select(*request_columns, "recorded")
    )


def last_recorded_response() -> Column:
    """Return the final replayed response for a `get_recorded_requests` row: the first success, else the last one."""
    successful = F.filter(
        "recorded", lambda response: response["http_status"] < FIRST_ERROR_STATUS
    )
    return F.coalesce(F.get(successful, 0), F.element_at("recorded", -1))


def replay_transport(request: dict, attempt: int) -> FetchResponse | None:
    """Replay the response that `get_recorded_requests` attached for this attempt, if any."""
    if attempt > len(request["recorded"]):
        return None
    recorded = request["recorded"][attempt - 1]
    return FetchResponse(recorded["http_status"], recorded["body"], logged=recorded)


def _rate_limit(transport: Transport, seconds_per_call: float) -> Transport:
    """Throttle calls to a fixed interval. The first call also waits, so consecutive tasks respect the rate limit."""
    last_call_time = time.monotonic()

    def call_with_rate_limit(request: dict, attempt: int) -> FetchResponse | None:
        nonlocal last_call_time
        time.sleep(max(0.0, last_call_time + seconds_per_call - time.monotonic()))
        last_call_time = time.monotonic()
        return transport(request, attempt)

    return call_with_rate_limit


def _call_with_retry(transport: Transport, request: dict, policy: FetchPolicy) -> dict:
    """Try a request until it succeeds or attempts are exhausted, and return the last response as a record."""
    response, attempts = FetchResponse(None), 0
    while response.failed and attempts < policy.attempts:
        if attempts:
            time.sleep(policy.retry_wait_seconds)
        try:
            result = transport(request, attempts + 1)
        except ConfigurationError:
            raise
        except Exception:
            result = FetchResponse(None)
        if result is None:
            break
        response, attempts = result, attempts + 1
    return {
        **{name: request[name] for name in _REQUEST_COLUMNS},
        "fetched_at": dt.datetime.now(dt.UTC),
        **(response.logged or {}),
        "http_status": response.status,
        "body": response.body,
        "attempts": attempts,
    }


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > _SLICE_BYTES:
        yield from _split_batch(batch.slice(0, len(batch) // 2))
        yield from _split_batch(batch.slice(len(batch) // 2))
    else:
        yield batch


def fetch_history(
    requests_df: DataFrame, transport: Transport, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Fetch one response per request, including the number of `attempts` made.

    HTTP and connection errors are returned as rows, so one failing site does not block the
    others. Every action on the result calls the API again, so materialize it before use.
    """
    workers = policy.workers or requests_df.sparkSession.sparkContext.defaultParallelism
    if policy.workers or policy.calls_per_minute:
        requests_df = requests_df.repartition(workers, "request_id")
    schema = StructType.fromDDL(to_ddl({**RESPONSE, "attempts": "int"}))
    arrow_schema = to_arrow_schema(schema)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send = (
            _rate_limit(transport, 60 * workers / policy.calls_per_minute)
            if policy.calls_per_minute
            else transport
        )
        for batch in chain.from_iterable(map(_split_batch, batches)):
            responses, buffered_chars = [], 0
            for request in batch.to_pylist():
                responses.append(_call_with_retry(send, request, policy))
                buffered_chars += len(responses[-1]["body"] or "")
                if buffered_chars >= _BUFFER_CHARS:
                    yield pa.RecordBatch.from_pylist(responses, arrow_schema)
                    responses, buffered_chars = [], 0
            yield pa.RecordBatch.from_pylist(responses, arrow_schema)
        # Python workers are reused and would otherwise retain their peak memory for the rest of the application.
        pa.default_memory_pool().release_unused()

    fallback_id = F.xxhash64("request_id", "fetched_at")
    return requests_df.mapInArrow(fetch_batches, schema).withColumn(
        "response_id", F.coalesce("response_id", fallback_id)
    )
