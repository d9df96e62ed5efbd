"""Loading the API tables through a transport, against made-up servers."""

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from tidewater.plans import api_load
from tidewater.sinks.tables import VersionedTable

DAY = 86_400


def made_up_server(runs, failing=()):
    """A transport for one organisation whose busy repository had workflow runs at the
    given times (seconds since 1970)."""
    def transport(path, params):
        import datetime as dt

        stamp = lambda t: dt.datetime.fromtimestamp(t, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        if any(f in path for f in failing):
            return 500, "down"
        page, answer = params.get("page", 1), None
        if path.endswith("/repos"):
            answer = [{"id": i, "full_name": f"org/{n}"} for i, n in enumerate(("busy", "calm"))]
        elif path.endswith("/busy/actions/runs"):
            low, high = (re.sub("^>=", "", params["created"]).split("..") + ["9999"])[:2]
            found = [(i, t) for i, t in sorted(enumerate(runs), key=lambda r: -r[1]) if low <= stamp(t) <= high][:1000]
            return 200, json.dumps({"workflow_runs": [
                {"id": i, "created_at": stamp(t), "updated_at": stamp(t), "repository": {"id": 0, "full_name": "org/busy"}}
                for i, t in found[100 * (page - 1):100 * page]]})
        elif path.endswith("/runs"):
            return 200, '{"workflow_runs": []}'
        elif path.endswith("/jobs"):
            run = int(path.split("/")[-2])
            return 200, json.dumps({"jobs": [{"id": run * 10, "run_id": run}] if page == 1 else []})
        elif path.endswith("/commits"):
            answer = [{"sha": path, "commit": {"committer": {"date": stamp(20_000 * DAY)}}}]
        elif path.endswith("/pulls"):
            # Newest first: pages after the third hold nothing new and are never asked for.
            assert page <= 4
            return 200, json.dumps([{"id": 5000 - page, "number": 1, "updated_at": stamp((20_000 - page) * DAY)}])
        elif path.endswith("/jql"):
            token = params.get("nextPageToken")
            body = {"issues": [{"id": token or "1", "fields": {"updated": "2024-10-04T09:00:00.000+0900"}}]}
            return 200, json.dumps(body if token else {**body, "nextPageToken": "2"})
        elif path.endswith("/changelog"):
            at = params["startAt"]
            return 200, json.dumps({"startAt": at, "total": 2, "values": [{"id": f"{path}{at}", "created": "2024-10-04T09:00:00Z"}]})
        elif "/users/" in path:
            answer = [{"accountId": "u"}] if params["startAt"] == 0 else []
            return 200, json.dumps(answer)
        else:
            return 200, json.dumps({"startAt": 0, "total": 1, "values": [{"id": "9"}]})
        return 200, json.dumps(answer if page == 1 else [])

    return transport


@pytest.fixture
def cursors(spark):
    rows = [("pull_requests", "org/busy", (20_000 - 2) * DAY), ("pull_requests", "org/calm", (20_000 - 2) * DAY)]
    return spark.createDataFrame(rows, "resource string, parent_key string, at long").select(
        "resource", "parent_key", F.timestamp_seconds("at").alias("cursor"))


def test_no_run_is_lost_to_the_cap(spark, cursors, tmp_dir):
    # Made-up history: dense lately, sparse before, and 900 runs within one second.
    runs = [20_000 * DAY - 30 * i for i in range(2500)] + [19_000 * DAY + i * DAY for i in range(300)] + [15_000 * DAY] * 900
    result = api_load.load_apis(spark, api_load.fetch_with(made_up_server(runs), 4), cursors, "org", tmp_dir)
    found = {r["resource"]: (r["rows_loaded"], r["failed_parents"]) for r in result.collect()}
    assert found == {
        "repositories": (2, 0), "commits": (2, 0), "workflow_runs": (3700, 0), "workflow_jobs": (3700, 0),
        "pull_requests": (3, 0), "issues": (2, 0), "issue_changelogs": (4, 0), "issue_fields": (1, 0), "statuses": (1, 0), "users": (1, 0)}
    table = VersionedTable(spark, os.path.join(tmp_dir, "github/workflow_runs/table")).read()
    assert table.count() == table.select("id").distinct().count() == 3700

    # The next run starts at the saved cursors, and a parent that fails keeps its own.
    saved = lambda: {(r["resource"], r["parent_key"]): r["cursor"] for r in
                     api_load.saved_cursors(spark, tmp_dir, cursors).collect()}
    before = saved()
    server = made_up_server([*runs, 20_001 * DAY], failing=("/busy/commits", "/actions/runs/7/jobs"))
    again = api_load.load_apis(spark, api_load.fetch_with(server, 4), cursors, "org", tmp_dir)
    found = {r["resource"]: (r["rows_loaded"], r["failed_parents"]) for r in again.collect()}
    assert found["workflow_runs"] == (2 + sum(t >= 19_999 * DAY for t in runs) - 1, 0) and found["commits"] == (1, 1)
    after = saved()
    assert after["commits", "org/busy"] == before["commits", "org/busy"]
    assert after["workflow_runs", "org/busy"] > before["workflow_runs", "org/busy"]


def test_more_runs_in_a_second_than_a_query_gives(spark, cursors, tmp_dir):
    fetch = api_load.fetch_with(made_up_server([19_000 * DAY] * 1001), 4)
    with pytest.raises(Exception, match="org/busy has 1000 workflow runs or more within a second"):
        api_load.load_apis(spark, fetch, cursors, "org", tmp_dir)


def test_pages_that_came_from_one_task_land_in_many_files(spark, cursors, tmp_dir):
    server, calls = api_load.fetch_with(made_up_server([20_000 * DAY - 30 * i for i in range(900)]), 4), []

    def fetch(sent):
        calls.append(sent)
        if len(calls) > 2:
            raise InterruptedError
        return server(sent).coalesce(1)

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        with pytest.raises(InterruptedError):
            api_load.load_apis(spark, fetch, cursors, "org", tmp_dir)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    folder = os.path.join(tmp_dir, "_pages")
    landed = os.path.join(folder, os.listdir(folder)[0], "0001")
    assert len([name for name in os.listdir(landed) if name.endswith(".parquet")]) > 1
