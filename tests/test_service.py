"""API client tests. The endpoint and API key are fake, and no network calls are made."""

import io
import pickle
import time
import tracemalloc
import urllib.error
import urllib.request
import urllib.response

import pytest

from hazemill.sources.service import (
    API_KEY_VARIABLE,
    FetchResponse,
    FetchPolicy,
    HttpTransport,
    fetch_history,
    get_recorded_requests,
    replay_transport,
)
from tests.rows import make_df, collect_sorted_rows, make_response_df

ENDPOINT = "https://service.invalid/history"
API_KEY = "made-up-key"
REQUEST = {"latitude": 51.5, "longitude": -0.1, "range_start": 10, "range_end": 20}


def create_requests_df(spark, locations):
    schema = {
        "request_id": "bigint",
        "location": "string",
        "range_start": "bigint",
        "range_end": "bigint",
    }
    return make_df(
        spark,
        [(request_id, location, 0, 1) for request_id, location in enumerate(locations)],
        schema,
    )


def test_failed_request_is_retried_once_without_affecting_other_sites(spark):
    def fake_transport(request, attempt):
        if request["location"] == "unreachable":
            raise TimeoutError
        if request["location"] == "unexpected":
            raise ValueError
        statuses = {"sound": (200,), "flaky": (429, 200), "broken": (500, 503, 200)}[
            request["location"]
        ]
        return FetchResponse(statuses[attempt - 1], f"try {attempt}")

    responses_df = fetch_history(
        create_requests_df(
            spark, ["sound", "flaky", "broken", "unreachable", "unexpected"]
        ),
        fake_transport,
    )
    assert collect_sorted_rows(
        responses_df, "location", "attempts", "http_status", "body"
    ) == [
        ("broken", 2, 503, "try 2"),
        ("flaky", 2, 200, "try 2"),
        ("sound", 1, 200, "try 1"),
        ("unexpected", 2, None, None),
        ("unreachable", 2, None, None),
    ]


def test_missing_api_key_fails_job(spark):
    with pytest.raises(Exception, match=API_KEY_VARIABLE):
        fetch_history(create_requests_df(spark, "a"), HttpTransport(ENDPOINT)).collect()


def test_workers_share_the_rate_limit(spark):
    policy = FetchPolicy(calls_per_minute=600, workers=2)
    responses_df = fetch_history(
        create_requests_df(spark, "abcdefghijkl"),
        lambda *_: FetchResponse(200, str(time.time())),
        policy,
    )
    request_times = sorted(
        float(body) for (body,) in collect_sorted_rows(responses_df, "body")
    )
    assert (
        request_times[-1] - request_times[0]
        >= 0.95 * (len(request_times) - policy.workers) * 60 / policy.calls_per_minute
    )


def test_large_response_bodies_are_not_truncated(spark):
    requests_df = create_requests_df(spark, "abcde")
    responses_df = fetch_history(
        requests_df,
        lambda *_: FetchResponse(200, "é" * 6_000_000),
        FetchPolicy(workers=1),
    )
    assert (
        collect_sorted_rows(responses_df.selectExpr("octet_length(body) AS size"))
        == [(12_000_000,)] * 5
    )


def test_api_key_is_sent_but_not_pickled(monkeypatch):
    requested_urls = []

    def fake_urlopen(url, timeout):
        requested_urls.append(url)
        return urllib.response.addinfourl(io.BytesIO(b"{}"), {}, url, 200)

    monkeypatch.setenv(API_KEY_VARIABLE, API_KEY)
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport(ENDPOINT)
    assert transport(REQUEST, 1) == FetchResponse(200, "{}")
    assert requested_urls == [
        f"{ENDPOINT}?lat=51.5&lon=-0.1&start=10&end=20&appid={API_KEY}"
    ]
    assert API_KEY.encode() not in pickle.dumps(transport)


def test_api_key_is_redacted_from_error_response(monkeypatch):
    def raise_not_found(url, timeout):
        raise urllib.error.HTTPError(
            url, 404, "Not Found", {}, io.BytesIO(f"no page {url}".encode())
        )

    monkeypatch.setenv(API_KEY_VARIABLE, API_KEY)
    monkeypatch.setattr(urllib.request, "urlopen", raise_not_found)
    response = HttpTransport(ENDPOINT)(REQUEST, 1)
    assert response.status == 404 and response.body.endswith("appid=[key]")


def test_insecure_or_invalid_config_is_rejected(monkeypatch):
    monkeypatch.delenv(API_KEY_VARIABLE, raising=False)
    with pytest.raises(RuntimeError, match=API_KEY_VARIABLE):
        HttpTransport(ENDPOINT)(REQUEST, 1)
    with pytest.raises(ValueError, match="https"):
        HttpTransport("http://service.invalid/history")
    with pytest.raises(ValueError, match="attempt"):
        FetchPolicy(attempts=0)


def test_worker_peak_memory_is_bounded_for_large_responses(spark, monkeypatch):
    requests_df = get_recorded_requests(
        make_response_df(spark, [{"body": "x" * 100_000}] * 200)
    )
    map_funcs = []
    original_map_in_arrow = type(requests_df).mapInArrow
    monkeypatch.setattr(
        type(requests_df),
        "mapInArrow",
        lambda *args: map_funcs.append(args[1]) or original_map_in_arrow(*args),
    )
    fetch_history(requests_df, replay_transport)
    request_batches = requests_df.toArrow().combine_chunks().to_batches()
    tracemalloc.start()
    lengths = [
        len(body.as_py())
        for response_batch in map_funcs[0](iter(request_batches))
        for body in response_batch["body"]
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert lengths == [100_000] * 200 and peak_bytes < 5_000_000
