"""One run of the API sources from request to table.

Cursors and landed parents give the requests, which are sent in rounds: repositories and
issues first, then what depends on them.  Every round lands its pages before anything
reads them.  A query for workflow runs gives no more than ``RUNS_CAP`` of them, the newest
first.  One that is full is followed by queries for the time before its oldest run, cut
into windows that double in length, so that few rounds find even a long history.
When all pages have landed, the tables are loaded, and then the cursors are saved.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.incremental import START_DATE, bound_text
from tidewater.plans import github, jira, requests
from tidewater.session import checkpoint_root
from tidewater.sinks.tables import VersionedTable, join_path
from tidewater.sources.api_pages import distinct_pages, page_records
from tidewater.sources.fetch import Paging, fetch_pages

#: Workflow runs that one query gives at most.
RUNS_CAP = 1000

#: Windows that a repository can have in one round.
MOST_WINDOWS = 1_000_000

#: How each resource is paged.
PAGING = {
    "repositories": Paging("page"), "commits": Paging("page"),
    "workflow_runs": Paging("page", records="workflow_runs"), "workflow_jobs": Paging("page", records="jobs"),
    "pull_requests": Paging("page", newest_first="updated_at"),
    "issues": Paging("token", records="issues"), "issue_changelogs": Paging("offset", records="values"),
    "issue_fields": Paging("offset", page_size=50, records="values"), "statuses": Paging("link", records="values"),
    "users": Paging("offset_no_total", page_size=50),
}


def fetch_with(transport: Callable, partitions: int | None = None) -> Callable[[DataFrame], DataFrame]:
    """Fetch requests with ``transport(path, params) -> (status, body)``."""
    return lambda sent: fetch_pages(sent, transport, PAGING, partitions=partitions)


def _utc(time: Column) -> Column:
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), time.cast("timestamp_ntz"))
    return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def with_params(planned: DataFrame) -> DataFrame:
    """Spell each request's bound as its endpoint does, and give it a slice.

    Requests for workflow runs may have an upper end in ``until``, which is included."""
    if "until" not in planned.columns:
        planned = planned.withColumns({"until": F.lit(None).cast("timestamp"), "slice": F.lit(0)})
    kind, since = F.col("resource"), _utc(F.col("bound"))
    created = F.when(F.col("until").isNull(), F.concat(F.lit(">="), since)).otherwise(
        F.concat(since, F.lit(".."), _utc(F.col("until"))))
    params = F.when(kind == "commits", F.create_map(F.lit("since"), since)) \
        .when(kind == "workflow_runs", F.create_map(F.lit("created"), created)) \
        .when(kind == "pull_requests", F.create_map(*map(F.lit, (
            "state", "all", "sort", "updated", "direction", "desc")))) \
        .when(kind == "issues", F.create_map(F.lit("jql"), F.concat(bound_text(F.col("bound")), F.lit(" order by updated")),
                                             F.lit("fields"), F.lit("*all")))
    return planned.withColumn("params", F.coalesce(F.to_json(params), F.lit("{}")))


def earlier_windows(sent: DataFrame, pages: DataFrame, number: int, cap: int = RUNS_CAP) -> DataFrame:
    """The requests that follow from queries for workflow runs that were full.

    ``sent`` holds the queries and ``pages`` what they gave.  The time from a query's bound
    to the oldest run it gave is cut into windows.  The latest is as long as the time that
    the query's runs span, and each is twice as long as the one after it.  ``number`` tells
    the rounds apart.
    """
    created = F.unix_seconds(F.get_json_object("record", "$.created_at").try_cast("timestamp"))
    given = page_records(pages, ["workflow_runs"]).groupBy(F.col("parent_key").alias("of"), F.col("slice").alias("in_slice")).agg(
        F.count(F.lit(1)).alias("n"), F.min(created).alias("oldest"), F.max(created).alias("newest"))
    full = sent.where("resource = 'workflow_runs'").join(
        given.where(F.col("n") >= cap), (F.col("parent_key") == F.col("of")) & (F.col("slice") == F.col("in_slice")))
    low = F.unix_seconds("bound")
    stuck = F.raise_error(F.format_string("%s has %d workflow runs or more within a second, at %s",
                                          "parent_key", F.lit(cap), _utc(F.timestamp_seconds("oldest"))))
    full = full.withColumn("span", F.when(F.unix_seconds("until") == low, stuck.cast("long")).otherwise(
        F.greatest(F.lit(1), F.col("newest") - F.col("oldest"))))
    steps = F.ceil(F.log2((F.col("oldest") - low + 1) / F.col("span") + 1)).cast("int")
    cut = full.withColumn("step", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), steps - 1))))
    high = F.col("oldest") - F.col("span") * (F.pow(F.lit(2), "step") - 1).cast("long")
    start = F.col("oldest") - F.col("span") * (F.pow(F.lit(2), F.col("step") + 1) - 1).cast("long") + 1
    cut = cut.select("resource", "parent_key", "path", F.timestamp_seconds(F.greatest(low, start)).alias("bound"),
                     F.timestamp_seconds(high).alias("until")).where("until >= bound")
    place = F.row_number().over(Window.partitionBy("parent_key").orderBy("until"))
    return cut.withColumn("slice", place + number * MOST_WINDOWS)


def saved_cursors(spark: SparkSession, dest: str, cursors: DataFrame) -> DataFrame:
    """The cursors that earlier runs saved in ``dest``, and those of ``cursors`` for the rest."""
    for name in ("github", "jira"):
        saved = VersionedTable(spark, join_path(dest, name, "_cursors")).read()
        if saved is not None:
            known = saved.select(F.col("resource").alias("__r"), F.col("parent_key").alias("__p"))
            same = (F.col("resource") == F.col("__r")) & F.col("parent_key").eqNullSafe(F.col("__p"))
            cursors = cursors.join(known, same, "left_anti").unionByName(saved)
    return cursors


def load_apis(spark: SparkSession, fetch: Callable[[DataFrame], DataFrame], cursors: DataFrame, organisation: str,
              dest: str, start_date: dt.datetime = START_DATE, lookback_days: int = 1) -> DataFrame:
    """Fetch and load all ten API tables into ``dest``, then save the cursors there.

    ``fetch`` turns a table of requests (resource, parent_key, slice, path, params, bound)
    into pages; see :func:`fetch_with`.  A parent that fails stops no other and keeps its
    cursor.  Returns per resource the distinct keys loaded and the parents that failed.
    """
    checkpoint_root(spark)
    cursors = saved_cursors(spark, dest, cursors.select("resource", "parent_key", "cursor")).checkpoint()
    folder, landed = join_path(dest, "_pages", uuid.uuid4().hex), []

    def land(planned: DataFrame) -> tuple[DataFrame, DataFrame]:
        sent = with_params(planned).checkpoint()
        landed.append(join_path(folder, f"{len(landed):04d}"))
        # A busy parent's pages come from one task. They are spread, as every load parses them.
        fetch(sent).repartition("resource", "parent_key", "slice", "page").write.parquet(landed[-1])
        return sent, spark.read.parquet(landed[-1])

    _, first = land(requests.first_requests(spark, cursors, organisation, start_date))
    sent, pages = land(requests.repository_requests(first, cursors, start_date, lookback_days).unionByName(
        requests.changelog_requests(jira.load_issues(first, cursors, start_date))))
    while (more := earlier_windows(sent, pages, len(landed)).checkpoint()).limit(1).count():
        sent, pages = land(more)
    runs = github.load_workflow_runs(spark.read.parquet(*landed), cursors, start_date, lookback_days)
    land(requests.job_requests(runs.selected()))

    pages = spark.read.parquet(*landed)
    loaded = github.sync(spark, pages, cursors, join_path(dest, "github"), start_date, lookback_days).select(
        F.col("table_name").alias("resource"), "rows_loaded")
    loaded = loaded.union(jira.sync(spark, pages, cursors, join_path(dest, "jira"), start_date).select("table_name", "loaded"))
    failed = distinct_pages(pages).where("error is not null").select("resource", "parent_key").distinct().groupBy(
        "resource").agg(F.count(F.lit(1)).alias("failed_parents"))
    return loaded.join(failed, "resource", "left").select(
        "resource", "rows_loaded", F.coalesce("failed_parents", F.lit(0)).cast("long").alias("failed_parents"))
