import datetime as dt
import json

from pyspark.sql import functions as F

from tidewater.operators.flatten import flatten_records
from tidewater.plans import github, jira
from tidewater.sinks.tables import VersionedTable
from tidewater.sources.api_pages import page_records, quarantine

PAGE_DDL = "resource string, parent_key string, slice int, page int, body string, error string"


def pages(spark, rows):
    return spark.createDataFrame(rows, PAGE_DDL)


def test_quarantine_and_records(spark):
    # made-up pages: a failure, a missing body, a body cut off mid-JSON, a
    # page landed twice and a page with multi-byte text
    good = json.dumps([{"id": 1, "full_name": "o/ä"}, {"id": 2, "full_name": "o/b"}])
    df = pages(spark, [
        ("repositories", "o", 0, 1, good, None),
        ("repositories", "o", 0, 1, good, None),
        ("repositories", "o", 0, 2, None, "HTTP 500"),
        ("repositories", "o", 0, 3, None, None),
        ("repositories", "o", 0, 4, '[{"id": 3', None),
        ("workflow_runs", "o/a", 0, 1, json.dumps({"total_count": 1, "workflow_runs": [{"id": 9}]}), None),
        ("workflow_runs", "o/a", 0, 2, json.dumps({"total_count": 1, "workflow_runs": []}), None),
    ])
    reasons = sorted(r.reason for r in quarantine(df).collect())
    assert reasons == ["bad_json", "error", "no_body"]
    recs = page_records(df).collect()
    assert sorted((r.resource, r.pos, json.loads(r.record)["id"]) for r in recs) == \
        [("repositories", 0, 1), ("repositories", 1, 2), ("workflow_runs", 0, 9)]


def test_flatten_depth_and_json_paths(spark):
    rec = {"id": 1, "user": {"login": "u", "org": {"id": 5}}, "labels": [{"name": "x"}],
           "n": 1.5, "mixed": "a"}
    rec2 = {"id": 2, "user": None, "labels": [], "n": 2, "mixed": 3}
    df = spark.createDataFrame([(json.dumps(rec),), (json.dumps(rec2),)], "record string")
    d0 = flatten_records(df, 0).main()
    assert set(d0.columns) == {"id", "user", "labels", "n", "mixed"}
    d1 = flatten_records(df, 1)
    assert "user__login" in d1.columns and "user__org" in d1.columns
    d2 = flatten_records(df, 2)
    assert "user__org__id" in d2.columns
    pinned = flatten_records(df, 2, json_paths=frozenset({"user.org"}))
    assert "user__org" in pinned.columns
    rows = {r.id: r for r in d2.main().collect()}
    assert rows[1].n == 1.5 and rows[2].n == 2.0
    kids = d2.children("id")["labels"].collect()
    assert [(k.parent_id, k.idx, k.name) for k in kids] == [(1, 0, "x")]


def test_child_tables_come_from_latest_occurrence(spark):
    first = {"total_count": 1, "jobs": [{"id": 5, "steps": [{"name": "a"}, {"name": "b"}]}]}
    later = {"total_count": 1, "jobs": [{"id": 5, "steps": [{"name": "c"}]}]}
    df = pages(spark, [("workflow_jobs", "1", 0, 1, json.dumps(first), None),
                       ("workflow_jobs", "1", 0, 2, json.dumps(later), None)])
    runs = spark.createDataFrame([(1,)], "id long")
    loaded = github.load_workflow_jobs(df, runs)
    steps = loaded.children["steps"].collect()
    assert [(s.parent_id, s.idx, s.name) for s in steps] == [(5, 0, "c")]
    other = github.load_workflow_jobs(df, spark.createDataFrame([(2,)], "id long"))
    assert other.table.count() == 0


def test_commits_lookback_and_cursor_advance(spark):
    def commit(sha, when):
        return {"sha": sha, "commit": {"committer": {"date": when}, "author": {"name": "n"}}}

    body = json.dumps([commit("a", "2026-02-10T00:00:00Z"), commit("b", "2026-02-08T12:00:00Z"),
                       commit("c", "2026-02-01T00:00:00Z")])
    df = pages(spark, [("commits", "o/r", 0, 1, body, None),
                       ("commits", "o/fail", 0, 1, None, "HTTP 502"),
                       ("commits", "o/new", 0, 1, json.dumps([commit("d", "1999-01-01T00:00:00Z")]), None)])
    utc = dt.timezone.utc
    cursors = spark.createDataFrame(
        [("commits", "o/r", dt.datetime(2026, 2, 9, tzinfo=utc)),
         ("commits", "o/fail", dt.datetime(2026, 1, 1, tzinfo=utc)),
         ("commits", "o/epoch", dt.datetime(1970, 1, 1, tzinfo=utc))],
        "resource string, parent_key string, cursor timestamp")
    loaded = github.load_commits(df, cursors)
    assert sorted(r.sha for r in loaded.table.collect()) == ["a", "b", "d"]
    new = {r.parent_key: r.cursor for r in github.new_cursors(df, cursors, [loaded]).collect()}
    assert new["o/r"].replace(tzinfo=None) == dt.datetime(2026, 2, 10)
    assert new["o/fail"].replace(tzinfo=None) == dt.datetime(2026, 1, 1)
    assert new["o/new"].replace(tzinfo=None) == dt.datetime(1999, 1, 1)
    assert "o/epoch" in new


def test_users_stop_at_first_empty_page_and_statuses_follow_links(spark):
    def users(ids):
        return json.dumps([{"accountId": i, "displayName": "é"} for i in ids])

    df = pages(spark, [
        ("users", None, 0, 1, users(["a", "b"]), None),
        ("users", None, 0, 2, users([]), None),
        ("users", None, 0, 3, users(["late"]), None),
        ("statuses", None, 0, 1, json.dumps({"values": [{"id": "1"}], "nextPage": "u"}), None),
        ("statuses", None, 0, 2, json.dumps({"values": [{"id": "2"}]}), None),
        ("statuses", None, 0, 3, json.dumps({"values": [{"id": "3"}]}), None),
    ])
    assert sorted(r.accountId for r in jira.load_users(df).collect()) == ["a", "b"]
    assert sorted(r.id for r in jira.load_statuses(df).collect()) == ["1", "2"]


def _split(ts, start, end, cap):
    inside = [t for t in ts if start <= t < end]
    if len(inside) <= cap:
        return [(start, end, len(inside))]
    mid = start + (end - start) // 2
    return _split(ts, start, mid, cap) + _split(ts, mid, end, cap)


def test_values_of_mixed_kinds_stay_apart_as_json(spark):
    recs = ['{"id": 1, "v": "3"}', '{"id": 2, "v": 3}', '{"id": 3, "v": {"a": 1}}', '{"id": 4, "v": null}',
            '{"id": 5}', '{"id": 6, "kids": [{"w": "1"}, {"w": 1}]}']
    flat = flatten_records(spark.createDataFrame([(r,) for r in recs], "record string"), 2)
    assert {r.id: r.v for r in flat.main().collect()} == {
        1: '"3"', 2: "3", 3: '{"a":1}', 4: None, 5: None, 6: None}
    assert [k.w for k in flat.children("id")["kids"].orderBy("idx").collect()] == ['"1"', "1"]


NO_CURSORS = "resource string, parent_key string, cursor timestamp"


def test_a_field_may_change_its_type_between_runs(spark, tmp_dir):
    cursors = spark.createDataFrame([], NO_CURSORS)

    def run(repos):
        github.sync(spark, pages(spark, [("repositories", "o", 0, 1, json.dumps(repos), None)]), cursors, tmp_dir)
        return {r.id: r for r in VersionedTable(spark, f"{tmp_dir}/repositories/table").read().collect()}

    run([{"id": 1, "size": 3, "owner": None}, {"id": 2, "size": 4, "owner": None}])
    second = [{"id": 2, "size": "big", "owner": {"login": "x"}}]
    after = run(second)
    assert (after[1].size, after[2].size, after[2].owner__login) == ("3", "big", "x")
    assert run(second) == after


def test_issues_cursor_waits_for_broken_pages(spark, tmp_dir):
    cursors = spark.createDataFrame([("issues", None, dt.datetime(2026, 1, 1))], NO_CURSORS)
    body = json.dumps({"issues": [{"id": "7", "fields": {"updated": "2026-02-01T00:00:00.000+0000"}}]})
    good = ("issues", None, 0, 1, body, None)
    for name, rows, month in (("a", [good], 2), ("b", [good, ("issues", None, 0, 2, '{"iss', None)], 1)):
        jira.sync(spark, pages(spark, rows), cursors, f"{tmp_dir}/{name}")
        assert VersionedTable(spark, f"{tmp_dir}/{name}/_cursors").read().first().cursor.month == month
