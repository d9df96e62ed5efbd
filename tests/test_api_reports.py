"""Reports over landed API pages against plain models, and the child tables of issues."""

import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from test_api_models import keep_latest, records, ts, usable_pages
from tidewater.plans import jira
from tidewater.sinks.tables import VersionedTable

PAGES = "resource string, parent_key string, slice int, page int, body string, error string"


def naive(moment):
    return None if moment is None else ts(moment).replace(tzinfo=None) - ts(moment).utcoffset()


def stays(pages):
    issues, changes = {}, {}
    for p in pages:
        if p["resource"] == "issues":
            for i, r in enumerate(records(p, "issues")):
                keep_latest(issues, r["id"], (ts(r["fields"]["updated"]), p["slice"], p["page"], i), r)
    for p in pages:
        if p["resource"] == "issue_changelogs" and p["parent_key"] in issues:
            for i, r in enumerate(records(p, "values")):
                if p["json"].get("total") is None or p["json"].get("startAt") is None \
                        or p["json"]["startAt"] + i < p["json"]["total"]:
                    keep_latest(changes, r["id"], (p["slice"], p["page"], i), {**r, "issue": p["parent_key"]})
    turns = defaultdict(list)
    for _, r in changes.values():
        for place, item in enumerate(r["items"]):
            if item["field"] == "status":
                turns[r["issue"]].append((naive(r["created"]), int(r["id"]), place, item["fromString"], item["toString"]))
    for key, (_, r) in issues.items():
        found = sorted(turns[key])
        at = [naive(r["fields"]["created"]), *(t[0] for t in found), None]
        names = [found[0][3] if found else (r["fields"].get("status") or {}).get("name"), *(t[4] for t in found)]
        yield from ((key, n + 1, name, at[n], at[n + 1]) for n, name in enumerate(names))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_status_histories_match_a_sequential_model(spark, scale):
    base = data_dir(scale)
    got = [tuple(r) for r in jira.issue_status_history_job(spark, base).collect()]
    assert sorted(got, key=str) == sorted(stays(usable_pages(base)), key=str)


def test_changes_of_one_instant_and_day_keep_their_order(spark):
    log = [("10", "2024-01-02T01:00:00.000+0000", "b", "c"), ("9", "2024-01-02T02:00:00.000+0100", "a", "b"),
           ("11", "2024-01-03T00:00:00.000+0000", "c", "c"), ("12", "2024-01-05T00:00:00.000+0000", "c", "d")]
    body = json.dumps({"values": [{"id": i, "created": at, "items": [
        {"field": "labels", "fromString": "", "toString": "x"}, {"field": "status", "fromString": a, "toString": b}]}
        for i, at, a, b in log]})
    issues = json.dumps({"issues": [{"id": "1", "fields": {"created": "2024-01-01T00:00:00.000+0000", "status": {"name": "d"}}},
                                    {"id": "2", "fields": {"status": {"name": "new"}}}]})
    pages = spark.createDataFrame([("issues", None, 0, 1, issues, None), ("issue_changelogs", "1", 0, 1, body, None)], PAGES)
    got = jira.status_history(pages).orderBy("issue_id", "stay_no").collect()
    assert [(r.issue_id, r.stay_no, r.status, r.left_at and r.left_at.day) for r in got] == [
        ("1", 1, "a", 2), ("1", 2, "b", 2), ("1", 3, "c", 3), ("1", 4, "c", 5), ("1", 5, "d", None), ("2", 1, "new", None)]


def gaps(base):
    total = {"workflow_runs": "total_count", "workflow_jobs": "total_count", "issue_changelogs": "total", "issue_fields": "total"}
    landed = defaultdict(lambda: defaultdict(list))
    for r in pq.read_table(f"{base}/api_pages.parquet").to_pylist():
        landed[r["resource"], r["parent_key"], r["slice"]][r["page"]]
    for p in usable_pages(base):
        landed[p["resource"], p["parent_key"], p["slice"]][p["page"]].append(p)
    for key, pages in landed.items():
        bodies = [c["json"] for copies in pages.values() for c in copies]
        told = [b[total[key[0]]] for b in bodies if key[0] in total and isinstance(b, dict) and b.get(total[key[0]]) is not None]
        field = {"workflow_jobs": "jobs", "workflow_runs": "workflow_runs", "issues": "issues", "issue_changelogs": "values",
                 "issue_fields": "values", "statuses": "values"}.get(key[0])
        count = sum(max((len(records(c, field)) for c in copies), default=0) for copies in pages.values())
        missing = [n for n in range(1, max(pages) + 1) if not pages.get(n)]
        if any(isinstance(c["json"], dict) and (c["json"].get("nextPage") or c["json"].get("nextPageToken"))
               for c in pages[max(pages)]):
            missing.append(max(pages) + 1)
        if missing or (told and count < max(told)):
            yield (*key, max(told, default=None), count, missing)


def test_arrays_of_issues_become_child_tables(spark, tmp_dir):
    cursors = spark.createDataFrame([], "resource string, parent_key string, cursor timestamp")

    def run(*issues):
        body = json.dumps({"issues": [{"id": i, "fields": {"updated": "2024-01-01T00:00:00.000+0000"}, **links}
                                      for i, links in issues]})
        jira.sync(spark, spark.createDataFrame([("issues", None, 0, 1, body, None)], PAGES), cursors, tmp_dir)
        links = VersionedTable(spark, os.path.join(tmp_dir, "issues", "links")).read()
        return sorted((r.parent_id, r.idx, r.to) for r in links.collect())

    to = lambda *names: {"links": [{"to": n} for n in names]}
    assert run(("1", to("a", "b")), ("2", to("c"))) == [("1", 0, "a"), ("1", 1, "b"), ("2", 0, "c")]
    assert run(("1", to("z"))) == [("1", 0, "z"), ("2", 0, "c")]
    assert run(("1", {})) == [("2", 0, "c")]
