"""Answers of a web service for the requests that a table holds.

Each distinct request is sent once. The answers are stored before they are joined back,
so nothing that follows sends a request again.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.operators.joins import join_keyed
from tickloom.sources.tables import stored

# Sends method, address and body within some seconds; gives code, headers and text.
Transport = Callable[[str, str, "str | None", float], "tuple[int, dict[str, str], str]"]

_REQUEST = ("method", "url", "body")
_ANSWER = "response_code int, headers map<string, string>, text string, elapsed_ms double, tries int, error string"
_SCHEMA = pa.schema([*((c, pa.string()) for c in _REQUEST), ("response_code", pa.int32()),
                     ("headers", pa.map_(pa.string(), pa.string())), ("text", pa.string()),
                     ("elapsed_ms", pa.float64()), ("tries", pa.int32()), ("error", pa.string())])


def send_http(method: str, url: str, body: str | None, timeout: float) -> tuple[int, dict[str, str], str]:
    """Send a request over HTTP; an error status is an answer too."""
    request = urllib.request.Request(url, None if body is None else body.encode(), method=method)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as answer:
            return answer.status, dict(answer.headers), answer.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as answer:
        return answer.code, dict(answer.headers), answer.read().decode("utf-8", "replace")


def _answer(request: tuple, transport: Transport, timeout: float, retries: int, pause: float) -> dict:
    """Send one request, again after a growing pause if it fails or the service is overloaded."""
    begun, found, error = time.monotonic(), (None, None, None), None
    for tries in range(1, retries + 2):
        try:
            found, error = transport(*request, timeout), None
        except OSError as problem:
            error = str(problem) or type(problem).__name__
        if error is None and found[0] != 429 and found[0] < 500:
            break
        if tries <= retries:
            time.sleep(pause * 2 ** (tries - 1))
    code, headers, text = found
    return dict(zip(_SCHEMA.names, (*request, code, list((headers or {}).items()), text,
                                    1000 * (time.monotonic() - begun), tries, error), strict=True))


def _answers(batches: Iterator[pa.RecordBatch], at_once: int, **options) -> Iterator[pa.RecordBatch]:
    with ThreadPoolExecutor(at_once) as pool:
        for batch in batches:
            requests = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            yield pa.RecordBatch.from_pylist(list(pool.map(partial(_answer, **options), requests)), _SCHEMA)


def enrich_by_request(rows: DataFrame, transport: Transport = send_http, tasks: int = 4, at_once: int = 8,
                      timeout: float = 10.0, retries: int = 2, pause: float = 0.5) -> DataFrame:
    """Add the answer to the request in ``method, url, body`` of every row.

    Adds ``response_code, headers, text, elapsed_ms, tries, error``. At most ``tasks`` times
    ``at_once`` requests are under way. A request that fails ``retries`` times more has the
    last answer, or no code and the reason in ``error``; rows without an address have nulls.
    A task that is lost sends its requests again.
    """
    requests = rows.where("url is not null").select(*_REQUEST).distinct().repartition(tasks, *_REQUEST)
    send = partial(_answers, at_once=at_once, transport=transport, timeout=timeout, retries=retries, pause=pause)
    answers = stored(requests.mapInArrow(send, "method string, url string, body string, " + _ANSWER), "answers")
    return join_keyed(rows, answers, _REQUEST, "left")
