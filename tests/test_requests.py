"""Requests go through a function in the process; there is no server."""

import os

from tickloom.operators.requests import enrich_by_request
from tickloom.session import ship_package


def test_each_request_is_sent_once_and_tried_again_on_failure(spark, tmp_path):
    ship_package(spark)
    log = str(tmp_path)

    def transport(method, url, body, timeout):
        """A made-up service; every call leaves a file."""
        seen = len([f for f in os.listdir(log) if f.startswith(url)])
        open(f"{log}/{url}-{seen}", "x").close()
        if url == "down":
            raise ConnectionError("no route")
        if url == "busy" and seen == 0:
            return 503, {}, "later"
        return (404 if url == "gone" else 200), {"kind": method}, f"{url}:{body}"

    rows = [(i, "GET", url, body, "x") for i, (url, body) in enumerate(
        [("a", None), ("a", None), ("busy", "b"), ("down", None), ("gone", None), (None, None)] * 5)]
    asked = spark.createDataFrame(rows, "id int, method string, url string, body string, other string").repartition(3)
    enriched = enrich_by_request(asked, transport, retries=2, pause=0.01)
    found = {r.id: r for r in enriched.collect()}
    assert enriched.count() == len(found) == len(rows)
    assert {(r.url, r.response_code, r.text, r.tries, r.error) for r in found.values()} == {
        ("a", 200, "a:None", 1, None), ("busy", 200, "busy:b", 2, None), ("down", None, None, 3, "no route"),
        ("gone", 404, "gone:None", 1, None), (None, None, None, None, None)}
    assert found[0].headers == {"kind": "GET"} and found[0].other == "x" and found[0].elapsed_ms >= 0
    assert sorted(os.listdir(log)) == ["a-0", "busy-0", "busy-1", "down-0", "down-1", "down-2", "gone-0"]
