"""Call HTTP endpoints from executors with bounded concurrency, timeouts and retries."""

from __future__ import annotations

import http.client
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Performs one attempt: (request row, 1-based attempt number, timeout in seconds) -> (status, body).
# Raises OSError if no response is received.
Transport = Callable[[Mapping[str, Any], int, float], tuple[int | None, str | None]]

RESPONSE_SCHEMA = (
    "request_id BIGINT, endpoint STRING, calls INT, status_code INT, body STRING, outcome STRING, "
    "error STRING, finished_at TIMESTAMP"
)
_ARROW_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "endpoint": pa.string(),
        "calls": pa.int32(),
        "status_code": pa.int32(),
        "body": pa.string(),
        "outcome": pa.string(),
        "error": pa.string(),
        "finished_at": pa.timestamp("us", "UTC"),
    }
)
_RESPONSES_IN_MEMORY = 512
_CHUNK_BYTES = 1 << 16


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, timeout and retry settings for HTTP requests.

    At most ``tasks * threads`` calls are in flight, each with a timeout of ``timeout_s``. A request
    is attempted up to ``max_calls`` times. The backoff starts at ``backoff_s`` and doubles with
    each retry.
    """

    tasks: int = 8
    threads: int = 4
    timeout_s: float = 10.0
    max_calls: int = 3
    backoff_s: float = 0.5


def is_success() -> Column:
    """Return a non-null boolean column that is true for responses with a 2xx status."""
    return col("status_code").isNotNull() & col("status_code").between(200, 299)


def http_get(
    request: Mapping[str, Any], call_no: int, timeout_s: float
) -> tuple[int, str]:
    """The default transport: GET the request's ``endpoint``, which must be an HTTP(S) URL."""
    endpoint = request["endpoint"] or ""
    if not endpoint.lower().startswith(("http://", "https://")):
        raise ValueError(f"not an HTTP address: {endpoint!r}")
    deadline = time.monotonic() + timeout_s
    try:
        response = urllib.request.urlopen(endpoint, timeout=timeout_s)
    except urllib.error.HTTPError as http_error:
        response = http_error
    body = bytearray()
    with response:
        while chunk := response.read1(_CHUNK_BYTES):
            body += chunk
            if time.monotonic() > deadline:
                raise TimeoutError(f"the answer took more than {timeout_s} seconds")
    return response.status, body.decode(errors="replace")


def fetch(
    requests: DataFrame,
    policy: FetchPolicy = FetchPolicy(),
    transport: Transport = http_get,
) -> DataFrame:
    """Return one row per request with its final response, including requests that failed.

    ``requests`` must have ``request_id`` and ``endpoint`` columns. An optional ``max_calls`` column
    can lower the policy's limit, and extra columns are passed to the transport. A request is
    retried on no response, a 429 or a 5xx. ``outcome`` is ``ok`` for a 2xx, ``gave_up`` if retries
    were exhausted, and ``refused`` otherwise.

    Each evaluation of the result sends the requests, so write it out before any other use.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(policy.threads) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _RESPONSES_IN_MEMORY):
                    pending = batch.slice(start, _RESPONSES_IN_MEMORY).to_pylist()
                    responses = pool.map(
                        lambda request: _fetch_with_retries(request, policy, transport),
                        pending,
                    )
                    yield pa.RecordBatch.from_pylist(list(responses), _ARROW_SCHEMA)

    return requests.repartition(policy.tasks, "request_id").mapInArrow(
        fetch_partition, RESPONSE_SCHEMA
    )


def _fetch_with_retries(
    request: Mapping[str, Any], policy: FetchPolicy, transport: Transport
) -> dict:
    max_calls = min(policy.max_calls, request.get("max_calls") or policy.max_calls)
    for call_no in range(1, max_calls + 1):
        if call_no > 1 and policy.backoff_s:
            time.sleep(policy.backoff_s * 2 ** (call_no - 2))
        try:
            (status, body), error = transport(request, call_no, policy.timeout_s), None
        except (OSError, ValueError, http.client.HTTPException) as exc:
            status, body, error = None, None, repr(exc)
        if _classify_status(status) != "gave_up":
            break
    return {
        "request_id": request["request_id"],
        "endpoint": request["endpoint"],
        "calls": call_no,
        "status_code": status,
        "body": body,
        "outcome": _classify_status(status),
        "error": error,
        "finished_at": datetime.now(timezone.utc),
    }


def _classify_status(status: int | None) -> str:
    if status is None or status == 429 or 500 <= status <= 599:
        return "gave_up"
    return "ok" if 200 <= status <= 299 else "refused"
