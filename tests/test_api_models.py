"""API tables compared with sequential models of the paging, bound and
de-duplication rules."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from tidewater.plans import github, jira

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def ts(s):
    if s is None:
        return None
    s = s.replace("Z", "+00:00")
    if len(s) > 5 and s[-5] in "+-" and s[-3] != ":":
        s = s[:-2] + ":" + s[-2:]
    return dt.datetime.fromisoformat(s)


def usable_pages(base):
    seen, out = set(), []
    for r in pq.read_table(f"{base}/api_pages.parquet").to_pylist():
        k = tuple(r[c] for c in ["resource", "parent_key", "slice", "page", "body", "error"])
        if k in seen:
            continue
        seen.add(k)
        if r["error"] is not None or r["body"] is None:
            continue
        try:
            r["json"] = json.loads(r["body"])
        except ValueError:
            continue
        out.append(r)
    return out


def saved(base, resource):
    return {r["parent_key"]: r["cursor"]
            for r in pq.read_table(f"{base}/cursors.parquet").to_pylist()
            if r["resource"] == resource}


def bound(cursors, key):
    cur = cursors.get(key)
    if cur is None or cur == EPOCH:
        return EPOCH
    return cur - dt.timedelta(days=1)


def records(page, field=None):
    body = page["json"]
    if field is None:
        return body if isinstance(body, list) else []
    return (body.get(field) or []) if isinstance(body, dict) else []


def keep_latest(best, key, order, rec):
    if key not in best or order > best[key][0]:
        best[key] = (order, rec)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pull_requests_stop_at_first_page_without_news(spark, scale):
    base = data_dir(scale)
    cursors = saved(base, "pull_requests")
    by_key = {}
    for p in usable_pages(base):
        if p["resource"] == "pull_requests":
            by_key.setdefault((p["parent_key"], p["slice"]), []).append(p)
    best = {}
    for (pk, _), ps in by_key.items():
        b = bound(cursors, pk)
        for p in sorted(ps, key=lambda x: x["page"]):
            new = [(i, r) for i, r in enumerate(records(p))
                   if ts(r.get("updated_at")) and ts(r["updated_at"]) >= b]
            if not new:
                break
            for i, r in new:
                keep_latest(best, r["id"], (ts(r["updated_at"]), p["slice"], p["page"], i), r)
    got = {r.id: r.updated_at.replace(tzinfo=None)
           for r in github.github_pull_requests_job(spark, base).collect()}
    assert got == {k: v[0][0].replace(tzinfo=None) for k, v in best.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_commits_and_runs_follow_repository_bounds(spark, scale):
    base = data_dir(scale)
    pages = usable_pages(base)
    cursors = saved(base, "commits")
    best = {}
    for p in pages:
        if p["resource"] != "commits":
            continue
        b = bound(cursors, p["parent_key"])
        for i, r in enumerate(records(p)):
            d = ts(((r.get("commit") or {}).get("committer") or {}).get("date"))
            if d is not None and d >= b:
                keep_latest(best, r["sha"], (p["slice"], p["page"], i), r)
    assert {r.sha for r in github.github_commits_job(spark, base).collect()} == set(best)

    cursors = saved(base, "workflow_runs")
    best = {}
    for p in pages:
        if p["resource"] != "workflow_runs":
            continue
        b = bound(cursors, p["parent_key"])
        for i, r in enumerate(records(p, "workflow_runs")):
            d = ts(r.get("created_at"))
            if d is not None and d >= b:
                keep_latest(best, r["id"], (ts(r.get("updated_at")), p["slice"], p["page"], i), r)
    got = {r.id: r.updated_at.replace(tzinfo=None)
           for r in github.github_workflow_runs_job(spark, base).collect()}
    assert got == {k: ts(v[1]["updated_at"]).replace(tzinfo=None) for k, v in best.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_issues_use_minute_floored_cursor(spark, scale):
    base = data_dir(scale)
    cur = saved(base, "issues").get(None) or EPOCH
    b = cur.replace(second=0, microsecond=0)
    best = {}
    for p in usable_pages(base):
        if p["resource"] != "issues":
            continue
        for i, r in enumerate(records(p, "issues")):
            d = ts((r.get("fields") or {}).get("updated"))
            if d is not None and d >= b:
                keep_latest(best, r["id"], (d, p["slice"], p["page"], i), r)
    assert {r.id for r in jira.jira_issues_job(spark, base).collect()} == set(best)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_advanced_cursors_match_model(spark, scale):
    base = data_dir(scale)
    pages = usable_pages(base)
    failed = {(r["resource"], r["parent_key"])
              for r in pq.read_table(f"{base}/api_pages.parquet").to_pylist()
              if r["error"] is not None}
    fields = {"commits": lambda r: ((r.get("commit") or {}).get("committer") or {}).get("date"),
              "workflow_runs": lambda r: r.get("created_at"),
              "pull_requests": lambda r: r.get("updated_at")}
    want = {}
    for res, get in fields.items():
        cursors = saved(base, res)
        newest = {}
        by_key = {}
        for p in pages:
            if p["resource"] == res:
                by_key.setdefault((p["parent_key"], p["slice"]), []).append(p)
        for (pk, _), ps in by_key.items():
            b = bound(cursors, pk)
            for p in sorted(ps, key=lambda x: x["page"]):
                recs = records(p, "workflow_runs" if res == "workflow_runs" else None)
                kept = [ts(get(r)) for r in recs if get(r) and ts(get(r)) >= b]
                if res == "pull_requests" and not kept:
                    break
                for k in kept:
                    newest[pk] = max(newest.get(pk, k), k)
        for pk in set(cursors) | set(newest):
            old = cursors.get(pk)
            if (res, pk) in failed:
                value = old
            else:
                value = max(x for x in (old, newest.get(pk)) if x is not None)
            if value is not None:
                want[(res, pk)] = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    got = {(r.resource, r.parent_key): r.cursor.astimezone(dt.timezone.utc).replace(tzinfo=None)
           if r.cursor.tzinfo else r.cursor
           for r in github.advance_cursors_job(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_workflow_health_matches_model(spark, scale):
    base = data_dir(scale)
    runs, jobs = {}, {}
    for p in usable_pages(base):
        for i, r in enumerate(records(p, p["resource"].removeprefix("workflow_"))
                              if p["resource"] == "workflow_jobs" else records(p, "workflow_runs")):
            place = (p["slice"], p["page"], i)
            if p["resource"] == "workflow_runs":
                keep_latest(runs, r["id"], (ts(r.get("updated_at")), *place), r)
            elif p["resource"] == "workflow_jobs":
                keep_latest(jobs, r["id"], place, (p["parent_key"], r))
    seconds = {}
    for _, (run, j) in jobs.values():
        if j.get("started_at") and j.get("completed_at"):
            took = (ts(j["completed_at"]) - ts(j["started_at"])).total_seconds()
            seconds[run] = seconds.get(run, 0) + took
    want = {}
    for _, r in runs.values():
        day = ts(r["created_at"]).date() if r.get("created_at") else None
        row = want.setdefault(((r.get("repository") or {}).get("full_name"), r.get("name"), day), [0, 0, 0])
        row[0] += 1
        row[1] += r.get("conclusion") == "failure"
        row[2] += seconds.get(str(r["id"]), 0)
    got = {(r.repository, r.workflow, r.day): [r.runs, r.failed, r.job_seconds]
           for r in github.workflow_health_job(spark, base).collect()}
    assert got == want
