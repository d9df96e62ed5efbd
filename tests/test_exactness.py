"""Results that must not change with size, and inputs at former limits."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F
from tidewater.operators.changes import bound_log
from tidewater.operators.median import lower_median
from tidewater.operators.merge import fill_unchanged
from tidewater.sinks.tables import VersionedTable
from tidewater.sources.api_pages import page_problem
from tidewater.sources.fetch import Paging, fetch_chain

import pgwire as w


def test_lower_median(spark):
    rng = random.Random(1)
    for n in (1, 2, 7, 500):
        values = [rng.choice([rng.randrange(-9, 9), rng.randrange(-10**15, 10**15)]) for _ in range(n)]
        frame = spark.createDataFrame([(v,) for v in [*values, None]], "v long")
        assert lower_median(frame, "v", parts=10) == sorted(values)[(n - 1) // 2]
    assert lower_median(frame.limit(0), "v") is None


def test_versions_beyond_a_million(spark, tmp_dir):
    table = VersionedTable(spark, tmp_dir)
    table.commit(spark.range(1), after=999_999)
    assert table.current_version() == 1_000_000
    table.commit(spark.range(2))
    assert table.read().count() == 2


def test_valid_bodies_are_not_quarantined(spark):
    bodies = ['{"a": 1, "a": 2}', "[]", "null", '{"a": [1, 2', "", "no json"]
    frame = spark.createDataFrame([(i, b, None) for i, b in enumerate(bodies)], "i int, body string, error string")
    found = [r[0] for r in frame.orderBy("i").select(page_problem()).collect()]
    assert found == [None, None, None, "bad_json", "bad_json", "bad_json"]


def test_chains_that_cannot_be_followed_end_with_an_error():
    link = Paging("link", next_field="next")
    pages = list(fetch_chain(lambda url, q: (200, json.dumps({"next": "/same"})), "/first", {}, link))
    assert [e is None for _, _, e in pages] == [True, True, False]
    pages = list(fetch_chain(lambda url, q: (200, '{"cut": ['), "/first", {}, link))
    assert len(pages) == 1 and pages[0][2].startswith("broken body")


def test_unchanged_cells_are_filled_by_the_whole_key(spark):
    rows = [(1, 1, "one", "I", 1, []), (1, 2, "two", "I", 2, []), (1, 1, None, "U", 3, ["note"])]
    frame = spark.createDataFrame(rows, "a long, b long, note string, _op string, _lsn long, toasted array<string>")
    filled = fill_unchanged(frame, ["a", "b"], ["note"]).where("_lsn = 3").collect()
    assert [r.note for r in filled] == ["one"]


def test_a_change_before_its_relation_fails_the_job(spark):
    log = w.LogBuilder()
    log.transaction(1, 0, w.insert(16385, ["1"]))
    log.add(w.relation(16385, "inventory", "customers", [("id", 20, -1, 1)]))
    with pytest.raises(ValueError, match="before any Relation"):
        bound_log(spark.createDataFrame(log.rows, "seq long, lsn long, payload binary"), table=("inventory", "customers"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_handoff_fills_cells_from_later_changes_only(spark, scale):
    """Notes after the hand-off come from the snapshot or a later change."""
    from tidewater.plans import postgres

    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    commits = postgres.read_table(spark, base, "wal_messages").where(postgres.message_tag() == "C")
    mid = lower_median(commits, "seq")
    start = commits.where(F.col("seq") == mid).first()["lsn"]
    log, target = postgres.customers_log(spark, base)
    records = postgres.change_records(log, *postgres.CUSTOMERS, target=target).where(F.col("_commit_lsn") > start)
    notes = {r.id: r.notes for r in postgres.read_table(spark, base, "src_customers").select("id", "notes").collect()}
    alive = set(notes)
    for r in sorted(records.collect(), key=lambda r: (r._lsn, r._op != "D")):
        if r._op == "D":
            alive.discard(r.id)
        else:
            alive.add(r.id)
            if "notes" not in r.toasted:
                notes[r.id] = r.notes
    found = {r.id: r.notes for r in postgres.snapshot_handoff_job(spark, base).collect()}
    assert found == {i: notes.get(i) for i in alive}
