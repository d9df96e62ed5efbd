"""Jira tables from landed API pages.

Issues load incrementally by their update time (one cursor for the whole
resource, floored to the minute and inclusive) and are upserted with their
changelogs; the field catalogue, statuses and users are replaced on every
run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.flatten import FlatTable, conform, flatten_records, with_declared
from tidewater.operators.incremental import START_DATE, bound_text, minute_bound
from tidewater.session import checkpoint_root, scratch_path
from tidewater.sinks.tables import VersionedTable, join_path
from tidewater.sources.api_pages import (
    latest_occurrence, page_records, quarantine, record_array, until_first_page, usable_pages)
from tidewater.sources.tables import read_table

POSITION = ["parent_key", "slice", "page", "pos"]

ISSUES_COLUMNS = (
    "id string, key string, self string, fields__summary string, "
    "fields__updated timestamp, fields__created timestamp, fields__status string, "
    "fields__priority string, fields__assignee string, fields__labels string, "
    "fields__description string, fields__customfield_10010 double")
CHANGELOG_COLUMNS = "id string, issue_id string, created timestamp, author string, items string"
FIELDS_COLUMNS = "id string, name string, custom boolean, schema string"
STATUS_COLUMNS = "id string, name string, statusCategory string"
USER_COLUMNS = "accountId string, displayName string, active boolean, accountType string"


def issues_cursor(cursors: DataFrame, start_date: dt.datetime = START_DATE):
    """The saved issues cursor as a one-row frame (start date if none)."""
    saved = cursors.where(F.col("resource") == "issues").agg(F.max("cursor").alias("c"))
    return saved.select(F.coalesce("c", F.lit(start_date).cast("timestamp")).alias("cursor"))


def _ts(df: DataFrame, names: list[str]) -> DataFrame:
    for n in names:
        if n in df.columns:
            df = df.withColumn(n, F.col(n).cast("string").try_cast("timestamp"))
    return df


def flat_issues(pages: DataFrame) -> FlatTable:
    recs = page_records(pages, ["issues"])
    ft = flatten_records(recs, 1, keep=POSITION)
    return replace(ft, table=with_declared(_ts(ft.table, ["fields__updated", "fields__created"]), ISSUES_COLUMNS))


def issues_with_arrays(pages: DataFrame, cursors: DataFrame, start_date: dt.datetime = START_DATE) -> FlatTable:
    """Issues updated at or after the minute-floored cursor, one per id, with the arrays that
    become child tables."""
    issues = flat_issues(pages)
    bound = issues_cursor(cursors, start_date).select(minute_bound(F.col("cursor")).alias("bound"))
    b = bound.first()["bound"]
    kept = issues.table.where(F.col("fields__updated") >= F.lit(b))
    return replace(issues, table=latest_occurrence(kept, ["id"], [F.col("fields__updated")]))


def load_issues(pages: DataFrame, cursors: DataFrame,
                start_date: dt.datetime = START_DATE) -> DataFrame:
    """Issues updated at or after the minute-floored cursor, one per id."""
    return issues_with_arrays(pages, cursors, start_date).main()


def changelog_records(pages: DataFrame, issue_ids: DataFrame) -> DataFrame:
    """Changelog records of the given issues, over the offset pages up to
    each page's total."""
    recs = page_records(pages, ["issue_changelogs"], paging=True)
    recs = recs.where(F.col("total").isNull() | F.col("start_at").isNull()
                      | (F.col("start_at") + F.col("pos") < F.col("total")))
    return recs.join(issue_ids.select(F.col("id").alias("parent_key")).distinct(),
                     "parent_key", "left_semi")


def load_changelogs(pages: DataFrame, issue_ids: DataFrame) -> DataFrame:
    """Changelog entries of the given issues, one per id."""
    ft = flatten_records(changelog_records(pages, issue_ids), 0, keep=POSITION)
    rows = with_declared(_ts(ft.main(), ["created"]).withColumn("issue_id", F.col("parent_key")),
                         CHANGELOG_COLUMNS)
    return latest_occurrence(rows, ["id"], [])


#: What a status history reads of an issue and of a changelog record.
ISSUE_STATUS = "id string, fields struct<updated string, created string, status struct<name string>>"
CHANGELOG_ITEMS = "id string, created string, items array<struct<field string, fromString string, toString string>>"


def status_history(pages: DataFrame) -> DataFrame:
    """The stays of every landed issue in its statuses: issue_id, stay_no, status, entered_at and
    left_at, which is NULL for the last one.

    A first stay begins with the issue, in the status that its first change left.  Changes are
    numbered within each issue and day, and days are joined by their counts, so an issue with very
    many changes is spread over many tasks."""
    records = page_records(pages, ["issues"]).select(*POSITION, F.from_json("record", ISSUE_STATUS).alias("r"))
    issues = latest_occurrence(records.select(
        *POSITION, "r.id", F.col("r.fields.updated").try_cast("timestamp").alias("updated"),
        F.col("r.fields.created").try_cast("timestamp").alias("begun"), F.col("r.fields.status.name").alias("name")),
        ["id"], [F.col("updated")]).select("id", "begun", "name")
    logged = changelog_records(pages, issues).select(
        *POSITION, F.from_json("record", CHANGELOG_ITEMS).alias("r")).select(*POSITION, "r.*")
    logged = latest_occurrence(logged, ["id"]).select(
        F.col("parent_key").alias("issue_id"), F.col("created").try_cast("timestamp").alias("at"),
        F.col("id").try_cast("decimal(38,0)").alias("number"), F.posexplode("items").alias("place", "item"))
    changes = logged.where("item.field = 'status'").select(
        "issue_id", F.to_date("at").alias("day"), F.struct("at", "number", "place").alias("turn"),
        F.col("item.fromString").alias("before"), F.col("item.toString").alias("status"))

    within = Window.partitionBy("issue_id", "day").orderBy("turn")
    changes = changes.select("*", F.row_number().over(within).alias("n"), F.lead("turn.at").over(within).alias("next"),
                             F.lead(F.lit(True)).over(within).isNull().alias("ends_day"))
    days = changes.groupBy("issue_id", "day").agg(
        F.count(F.lit(1)).alias("n_day"), F.min("turn.at").alias("first_at"), F.min_by("before", "turn").alias("first_before"))
    by_day = Window.partitionBy("issue_id").orderBy("day")
    days = days.select("issue_id", "day", "first_at", "first_before", F.lead("first_at").over(by_day).alias("next_day_at"), F.coalesce(
        F.sum("n_day").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    of = days.select(F.col("issue_id").alias("of"), F.col("day").alias("of_day"), "next_day_at", "earlier")
    later = changes.join(of, (F.col("issue_id") == F.col("of")) & F.col("day").eqNullSafe(F.col("of_day"))).select(
        "issue_id", (F.col("earlier") + F.col("n") + 1).cast("int").alias("stay_no"), "status",
        F.col("turn.at").alias("entered_at"), F.when(F.col("ends_day"), F.col("next_day_at")).otherwise(F.col("next")).alias("left_at"))
    opening = days.where("earlier = 0").select(F.col("issue_id").alias("of"), "first_at", "first_before")
    first = issues.join(opening, F.col("id") == F.col("of"), "left").select(
        F.col("id").alias("issue_id"), F.lit(1).alias("stay_no"),
        F.when(F.col("of").isNull(), F.col("name")).otherwise(F.col("first_before")).alias("status"),
        F.col("begun").alias("entered_at"), F.col("first_at").alias("left_at"))
    return first.unionByName(later)


def _replace_records(pages: DataFrame, resource: str, key: str, columns: str, stop=None) -> DataFrame:
    recs = page_records(pages, [resource], paging=True)
    if stop is not None:
        pg = usable_pages(pages).where(F.col("resource") == resource)
        pg = pg.withColumn("n_records", F.size(record_array(F.col("resource"), F.col("body")))) \
            .withColumn("next_page", F.from_json("body", "struct<nextPage:string>")["nextPage"])
        recs = until_first_page(recs, pg, stop(pg))
    ft = flatten_records(recs, 0, keep=POSITION)
    return latest_occurrence(with_declared(ft.main(), columns), [key], [])


def load_issue_fields(pages: DataFrame) -> DataFrame:
    return _replace_records(pages, "issue_fields", "id", FIELDS_COLUMNS)


def load_statuses(pages: DataFrame) -> DataFrame:
    """Statuses, following pages until one has no next link."""
    return _replace_records(pages, "statuses", "id", STATUS_COLUMNS, stop=lambda pg: F.col("next_page").isNull())


def load_users(pages: DataFrame) -> DataFrame:
    """Users, paging until the first empty page."""
    return _replace_records(pages, "users", "accountId", USER_COLUMNS,
                            stop=lambda pg: F.coalesce(F.col("n_records"), F.lit(0)) == 0)


# ------------------------------------------------------------------ jobs

def _inputs(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "api_pages"), read_table(spark, base_dir, "cursors")


def jira_issues_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issues updated since the saved cursor, flattened to depth 1."""
    pages, cursors = _inputs(spark, base_dir)
    return conform(load_issues(pages, cursors), ISSUES_COLUMNS)


def jira_issue_changelogs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changelogs of the issues loaded in this run."""
    pages, cursors = _inputs(spark, base_dir)
    issues = load_issues(pages, cursors)
    return conform(load_changelogs(pages, issues), CHANGELOG_COLUMNS)


def jira_issue_fields_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform(load_issue_fields(read_table(spark, base_dir, "api_pages")), FIELDS_COLUMNS)


def jira_statuses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform(load_statuses(read_table(spark, base_dir, "api_pages")), STATUS_COLUMNS)


def jira_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform(load_users(read_table(spark, base_dir, "api_pages")), USER_COLUMNS)


def incremental_cursor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The issues request bound from the saved cursor, what it admits and
    the cursor the run leaves behind."""
    pages, cursors = _inputs(spark, base_dir)
    cur = issues_cursor(cursors)
    issues = flat_issues(pages).main().select("id", "fields__updated")
    b = cur.select("cursor", minute_bound(F.col("cursor")).alias("bound")).first()
    kept = issues.where(F.col("fields__updated") >= F.lit(b["bound"]))
    stats = kept.agg(F.count_distinct("id").alias("kept"),
                     F.max("fields__updated").alias("newest")).first()
    row = spark.createDataFrame([(b["cursor"], b["bound"], stats["kept"], stats["newest"])],
                                "cursor timestamp, bound timestamp, kept bigint, newest timestamp")
    return row.select("cursor", bound_text(F.col("cursor")).alias("bound_text"), "bound", "kept",
                      F.greatest("cursor", "newest").alias("new_cursor"))


def issue_status_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which statuses each issue went through, and when."""
    return status_history(read_table(spark, base_dir, "api_pages"))


def parent_child_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changelog requests derived from issue records, with the number of
    changelog records found per issue."""
    pages = read_table(spark, base_dir, "api_pages")
    ids = page_records(pages, ["issues"]).select(
        F.get_json_object("record", "$.id").alias("issue_id")).where(
        F.col("issue_id").isNotNull()).distinct()
    kids = page_records(pages, ["issue_changelogs"]).groupBy(
        F.col("parent_key").alias("issue_id")).agg(F.count(F.lit(1)).alias("n"))
    return ids.join(kids, "issue_id", "left").select(
        "issue_id", F.format_string("/rest/api/3/issue/%s/changelog", "issue_id").alias("path"),
        F.coalesce("n", F.lit(0)).cast("long").alias("child_records"))


def sync(spark: SparkSession, pages: DataFrame, cursors: DataFrame, dest: str,
         start_date: dt.datetime = START_DATE) -> DataFrame:
    """One run: upsert issues with their child tables and changelogs, replace fields,
    statuses and users, then advance the issues cursor.  Returns per table the rows held
    and the rows that this run loaded.

    The cursor stays where it is if any page of issues could not be used, so
    that the next run asks for those issues again."""
    from tidewater.sinks.upsert import replace_table, upsert_with_children

    checkpoint_root(spark)
    flat = issues_with_arrays(pages, cursors, start_date)
    flat = replace(flat, table=flat.table.checkpoint())
    issues = flat.main()
    changelogs = load_changelogs(pages, issues).checkpoint()
    out = []
    for name, df, children in (("issues", issues, flat.children("id")), ("issue_changelogs", changelogs, {})):
        loaded = upsert_with_children(spark, join_path(dest, name), df, children, "id")
        held = VersionedTable(spark, join_path(dest, name, "table")).read().count()
        out.append((name, held, "merge", loaded))
    for name, df in (("issue_fields", load_issue_fields(pages)),
                     ("statuses", load_statuses(pages)), ("users", load_users(pages))):
        held = replace_table(spark, join_path(dest, name), df)
        out.append((name, held, "replace", held))
    newest = issues.agg(F.max("fields__updated")).first()[0]
    old = issues_cursor(cursors, start_date).first()["cursor"]
    broken = quarantine(pages).where(F.col("resource") == "issues").limit(1).count()
    new = old if broken or newest is None else max(old, newest)
    VersionedTable(spark, join_path(dest, "_cursors")).commit(
        spark.createDataFrame([("issues", None, new)],
                              "resource string, parent_key string, cursor timestamp"))
    return spark.createDataFrame(out, "table_name string, rows bigint, mode string, loaded bigint")


def jira_sync_job(spark: SparkSession, base_dir: str) -> DataFrame:
    pages, cursors = _inputs(spark, base_dir)
    return sync(spark, pages, cursors, scratch_path(spark, "jira")).drop("loaded")
