import json
import sys

from pyspark import cloudpickle

from tidewater.sources.api_pages import page_records, quarantine
from tidewater.sources.fetch import Paging, fetch_pages

# The transport below runs inside Python tasks, which cannot import this
# test module, so it travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fake_transport(path, params):
    """An in-process stand-in for an HTTP API (made up for the test)."""
    if path.startswith("/repos/broken"):
        return 500, "Internal Server Error"
    if path.startswith("/repos/"):
        page = params["page"]
        items = [{"id": page * 10 + i} for i in range(2)] if page <= 3 else []
        return 200, json.dumps(items)
    if path == "/fields":
        start = params["startAt"]
        values = [{"id": f"f{start + i}"} for i in range(min(2, 5 - start))]
        return 200, json.dumps({"startAt": start, "total": 5, "values": values})
    if path.startswith("/statuses"):
        nxt = "/statuses?p=2" if path == "/statuses" else None
        body = {"values": [{"id": path}]}
        if nxt:
            body["nextPage"] = nxt
        return 200, json.dumps(body)
    raise ValueError(path)


def _requests(spark, rows):
    return spark.createDataFrame(
        rows, "resource string, parent_key string, slice int, path string, params string")


def test_page_number_paging_and_failed_parent(spark):
    req = _requests(spark, [("commits", "o/a", 0, "/repos/a/commits", "{}"),
                            ("commits", "o/broken", 0, "/repos/broken/commits", "{}")])
    pages = fetch_pages(req, fake_transport, Paging("page", page_size=2), partitions=2)
    got = sorted((r.parent_key, r.page, r.error) for r in pages.collect())
    assert got == [("o/a", 1, None), ("o/a", 2, None), ("o/a", 3, None), ("o/a", 4, None),
                   ("o/broken", 1, "HTTP 500")]
    assert page_records(pages).count() == 6
    assert [r.reason for r in quarantine(pages).collect()] == ["error"]


def test_offset_and_link_paging(spark):
    req = _requests(spark, [("issue_fields", None, 0, "/fields", "{}")])
    pages = fetch_pages(req, fake_transport, Paging("offset", page_size=2, records="values"))
    assert sorted(r.page for r in pages.collect()) == [1, 2, 3]
    req = _requests(spark, [("statuses", None, 0, "/statuses", "{}")])
    pages = fetch_pages(req, fake_transport, Paging("link", records="values"))
    assert sorted(r.page for r in pages.collect()) == [1, 2]


def test_stop_predicate_ends_a_chain(spark):
    req = _requests(spark, [("pull_requests", "o/a", 0, "/repos/a/pulls", "{}")])
    pages = fetch_pages(req, fake_transport, Paging("page"),
                        stop=lambda body: any(r["id"] == 20 for r in body))
    assert sorted(r.page for r in pages.collect()) == [1, 2]
