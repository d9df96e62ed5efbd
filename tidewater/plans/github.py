"""GitHub tables from landed API pages.

Five resources: repositories (all of an organisation's), commits, workflow
runs and pull requests (per repository, incremental by a per-repository
cursor with a lookback) and workflow jobs (per run loaded in this run).
Each becomes a flattened table upserted on its key, with child tables for
arrays, and the cursors advance only after the data is written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.flatten import FlatTable, conform, flatten_records, with_declared
from tidewater.operators.incremental import (
    START_DATE, advance_cursors, capped_windows, lookback_bounds, with_bound)
from tidewater.session import scratch_path
from tidewater.sinks.tables import VersionedTable, join_path
from tidewater.sources.api_pages import (
    distinct_pages, latest_occurrence, page_records, until_first_page, usable_pages)
from tidewater.sources.tables import read_table

POSITION = ["parent_key", "slice", "page", "pos"]

#: Expected-result SQL (DuckDB) for the landed pages that cannot be used.
UNUSABLE_PAGES_SQL = """
SELECT resource, parent_key, slice, page,
  CASE WHEN error IS NOT NULL THEN 'error' WHEN body IS NULL THEN 'no_body'
       ELSE 'bad_json' END AS reason, error
FROM (SELECT DISTINCT * FROM api_pages)
WHERE error IS NOT NULL OR body IS NULL OR NOT json_valid(body)
"""


@dataclass(frozen=True)
class Resource:
    """How one API resource becomes a table."""
    name: str
    key: str
    depth: int
    columns: str
    timestamps: tuple[str, ...] = ()
    cursor: str | None = None


REPOSITORIES = Resource(
    "repositories", "id", 2,
    "id bigint, name string, full_name string, private boolean, fork boolean, "
    "language string, description string, stargazers_count bigint, owner__login string, "
    "owner__id bigint, license__key string, created_at timestamp, updated_at timestamp, "
    "pushed_at timestamp",
    timestamps=("created_at", "updated_at", "pushed_at"))
COMMITS = Resource(
    "commits", "sha", 2,
    "sha string, commit__author__name string, commit__author__email string, "
    "commit__author__date timestamp, commit__committer__date timestamp, "
    "commit__message string, author__login string, author__id bigint",
    timestamps=("commit__author__date", "commit__committer__date"),
    cursor="commit__committer__date")
WORKFLOW_RUNS = Resource(
    "workflow_runs", "id", 2,
    "id bigint, name string, run_number bigint, event string, status string, "
    "conclusion string, created_at timestamp, updated_at timestamp, head_sha string, "
    "run_attempt bigint, repository__id bigint, repository__full_name string",
    timestamps=("created_at", "updated_at"), cursor="created_at")
WORKFLOW_JOBS = Resource(
    "workflow_jobs", "id", 2,
    "id bigint, run_id bigint, name string, status string, conclusion string, "
    "started_at timestamp, completed_at timestamp",
    timestamps=("started_at", "completed_at"))
PULL_REQUESTS = Resource(
    "pull_requests", "id", 2,
    "id bigint, number bigint, state string, title string, body string, "
    "user__login string, user__id bigint, created_at timestamp, updated_at timestamp, "
    "closed_at timestamp, merged_at timestamp, head__ref string, head__sha string, "
    "base__ref string, base__repo__id bigint, base__repo__full_name string",
    timestamps=("created_at", "updated_at", "closed_at", "merged_at"),
    cursor="updated_at")

RESOURCES = (REPOSITORIES, COMMITS, WORKFLOW_RUNS, WORKFLOW_JOBS, PULL_REQUESTS)


def _as_instants(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    out = df
    for n in names:
        if n in out.columns:
            out = out.withColumn(n, F.col(n).cast("string").try_cast("timestamp"))
    return out


def flat_resource(pages: DataFrame, res: Resource) -> FlatTable:
    """Records of a resource flattened, timestamps read as instants."""
    recs = page_records(pages, [res.name])
    ft = flatten_records(recs, res.depth, keep=POSITION)
    table = with_declared(_as_instants(ft.table, res.timestamps), res.columns)
    return FlatTable(table, ft.columns, ft.child_paths)


@dataclass
class Loaded:
    """One resource's rows for this run: the winning record per key (with
    child arrays still attached), the table and child tables built from it,
    and the (parent_key, ts) values that advance the cursors."""
    resource: Resource
    flat: FlatTable
    winners: DataFrame
    cursor_values: DataFrame | None = None

    @property
    def table(self) -> DataFrame:
        return self.flat.main(self.winners)

    @property
    def children(self) -> dict[str, DataFrame]:
        return self.flat.children(self.resource.key, self.winners)

    def selected(self) -> DataFrame:
        return conform(self.table, self.resource.columns)

    def materialized(self) -> "Loaded":
        """The same rows with their lineage cut by a reliable checkpoint, so
        the table, its children and its counts are computed once."""
        return Loaded(self.resource, self.flat, self.winners.checkpoint(eager=True),
                      self.cursor_values)


def _finish(ft: FlatTable, rows: DataFrame, res: Resource, order: list[Column]) -> Loaded:
    return Loaded(res, ft, latest_occurrence(rows, [res.key], order))


def _incremental(pages: DataFrame, cursors: DataFrame, res: Resource,
                 start_date: dt.datetime, lookback_days: int) -> tuple[FlatTable, DataFrame]:
    ft = flat_resource(pages, res)
    bounds = lookback_bounds(cursors, res.name, start_date, lookback_days)
    rows = with_bound(ft.table, bounds, start_date)
    rows = rows.where(F.col(res.cursor) >= F.col("bound")).drop("bound")
    return ft, rows


def load_repositories(pages: DataFrame) -> Loaded:
    ft = flat_resource(pages, REPOSITORIES)
    return _finish(ft, ft.table, REPOSITORIES, [])


def load_commits(pages: DataFrame, cursors: DataFrame, start_date: dt.datetime = START_DATE,
                 lookback_days: int = 1) -> Loaded:
    ft, rows = _incremental(pages, cursors, COMMITS, start_date, lookback_days)
    out = _finish(ft, rows, COMMITS, [])
    out.cursor_values = rows.select("parent_key", F.col(COMMITS.cursor).alias("ts"))
    return out


def _all_runs(pages: DataFrame) -> Loaded:
    """Every landed workflow run, whatever the cursors say."""
    ft = flat_resource(pages, WORKFLOW_RUNS)
    return _finish(ft, ft.table, WORKFLOW_RUNS, [F.col("updated_at")])


def load_workflow_runs(pages: DataFrame, cursors: DataFrame, start_date: dt.datetime = START_DATE,
                       lookback_days: int = 1) -> Loaded:
    ft, rows = _incremental(pages, cursors, WORKFLOW_RUNS, start_date, lookback_days)
    out = _finish(ft, rows, WORKFLOW_RUNS, [F.col("updated_at")])
    out.cursor_values = rows.select("parent_key", F.col(WORKFLOW_RUNS.cursor).alias("ts"))
    return out


def load_workflow_jobs(pages: DataFrame, run_ids: DataFrame) -> Loaded:
    """Jobs of the given runs only (a semi join on the page's parent key)."""
    ft = flat_resource(pages, WORKFLOW_JOBS)
    parents = run_ids.select(F.col("id").cast("string").alias("parent_key")).distinct()
    rows = ft.table.join(parents, "parent_key", "left_semi")
    return _finish(ft, rows, WORKFLOW_JOBS, [])


def load_pull_requests(pages: DataFrame, cursors: DataFrame, start_date: dt.datetime = START_DATE,
                       lookback_days: int = 1) -> Loaded:
    """Pull requests newest first: pages after the first page without a new
    record add nothing."""
    ft = flat_resource(pages, PULL_REQUESTS)
    bounds = lookback_bounds(cursors, PULL_REQUESTS.name, start_date, lookback_days)
    rows = with_bound(ft.table, bounds, start_date) \
        .withColumn("__new", F.col("updated_at") >= F.col("bound"))
    per_page = rows.groupBy("parent_key", "slice", "page").agg(F.max("__new").alias("__any"))
    pg = usable_pages(pages).where(F.col("resource") == PULL_REQUESTS.name) \
        .select("resource", "parent_key", "slice", "page")
    pg = pg.join(per_page, ["parent_key", "slice", "page"], "left")
    rows = until_first_page(rows.withColumn("resource", F.lit(PULL_REQUESTS.name)), pg,
                            F.coalesce(F.col("__any"), F.lit(False)) == F.lit(False))
    rows = rows.where(F.col("__new")).drop("__new", "bound", "resource")
    out = _finish(ft, rows, PULL_REQUESTS, [F.col("updated_at")])
    out.cursor_values = rows.select("parent_key", F.col(PULL_REQUESTS.cursor).alias("ts"))
    return out


def failed_pages(pages: DataFrame, resource: str) -> DataFrame:
    return distinct_pages(pages).where((F.col("resource") == resource)
                                       & F.col("error").isNotNull())


def new_cursors(pages: DataFrame, cursors: DataFrame, loaded: list[Loaded]) -> DataFrame:
    """Advanced cursors of every incremental resource in ``loaded``."""
    out = None
    for ld in loaded:
        if ld.cursor_values is None:
            continue
        c = advance_cursors(ld.cursor_values, cursors, ld.resource.name,
                            failed_pages(pages, ld.resource.name))
        out = c if out is None else out.unionByName(c)
    return out


# ------------------------------------------------------------------ jobs

def _inputs(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "api_pages"), read_table(spark, base_dir, "cursors")


def github_repositories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The organisation's repositories, one row per id."""
    return load_repositories(read_table(spark, base_dir, "api_pages")).selected()


def github_commits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits at or after each repository's cursor minus one day."""
    pages, cursors = _inputs(spark, base_dir)
    return load_commits(pages, cursors).selected()


def github_workflow_runs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workflow runs from every time slice, one row per run."""
    pages, cursors = _inputs(spark, base_dir)
    return load_workflow_runs(pages, cursors).selected()


def github_workflow_jobs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs of the runs loaded in this run."""
    pages, cursors = _inputs(spark, base_dir)
    runs = load_workflow_runs(pages, cursors).table.select("id")
    return load_workflow_jobs(pages, runs).selected()


def github_pull_requests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pull requests updated at or after each repository's bound."""
    pages, cursors = _inputs(spark, base_dir)
    return load_pull_requests(pages, cursors).selected()


def advance_cursors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """New cursors for commits, workflow runs and pull requests."""
    pages, cursors = _inputs(spark, base_dir)
    loaded = [load_commits(pages, cursors), load_workflow_runs(pages, cursors),
              load_pull_requests(pages, cursors)]
    return new_cursors(pages, cursors, loaded)


def incremental_lookback_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per repository: the commits bound and how many commits it keeps and
    drops."""
    pages, cursors = _inputs(spark, base_dir)
    keys = distinct_pages(pages).where(F.col("resource") == "commits") \
        .select("parent_key").distinct()
    bounds = lookback_bounds(cursors, "commits")
    kb = with_bound(keys, bounds)
    ft = flat_resource(pages, COMMITS)
    recs = ft.table.select("parent_key", "sha", COMMITS.cursor)
    j = kb.join(recs, "parent_key", "left")
    kept = F.when(F.col(COMMITS.cursor) >= F.col("bound"), F.col("sha"))
    dropped = F.when(F.col(COMMITS.cursor) < F.col("bound"), F.col("sha"))
    return j.groupBy("parent_key", "bound").agg(
        F.count_distinct(kept).alias("kept"), F.count_distinct(dropped).alias("dropped"))


def capped_window_backfill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time windows of each repository's runs, at most 1,000 runs each."""
    from tidewater.session import checkpoint_root

    checkpoint_root(spark)
    ft = flat_resource(read_table(spark, base_dir, "api_pages"), WORKFLOW_RUNS)
    runs = latest_occurrence(ft.main(), ["id"], []).select(
        F.col("repository__full_name").alias("repository"), F.col("created_at").alias("ts"))
    return capped_windows(runs.where(F.col("ts").isNotNull()))


def flatten_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pull request records flattened to depth 2, one row per occurrence.

    The columns that every pull request has come first, then all others."""
    recs = page_records(read_table(spark, base_dir, "api_pages"), ["pull_requests"])
    flat = flatten_records(recs, 2).main()
    always = ("id bigint, number bigint, user__login string, head__sha string, base__ref string, "
              "base__repo__id bigint, base__repo__full_name string, updated_at string")
    return conform(flat, always, others=True)


def child_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Steps of each workflow job's latest occurrence."""
    ft = flat_resource(read_table(spark, base_dir, "api_pages"), WORKFLOW_JOBS)
    won = latest_occurrence(ft.table, ["id"], [])
    steps = ft.children("id", won)["steps"]
    return conform(steps, "parent_id bigint, idx int, name string, number bigint, "
                          "conclusion string")


def page_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of every usable page."""
    return page_records(read_table(spark, base_dir, "api_pages")).select(
        "resource", "parent_key", "slice", "page", "pos", "record")


def workflow_health(pages: DataFrame) -> DataFrame:
    """Runs, failed runs and seconds of job time per repository, workflow and UTC day.

    Job time is summed per run first, so a run without jobs still counts once."""
    runs = _all_runs(pages).selected().select(
        F.col("id").cast("string").alias("run"), F.col("repository__full_name").alias("repository"),
        F.col("name").alias("workflow"), "conclusion",
        F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int")).alias("day"))
    flat = flat_resource(pages, WORKFLOW_JOBS)
    jobs = flat.main().join(runs.select(F.col("run").alias("parent_key")), "parent_key", "left_semi")
    jobs = latest_occurrence(conform(jobs, "parent_key string, slice int, page int, pos int, id bigint, "
                                           "started_at timestamp, completed_at timestamp"), ["id"])
    took = F.unix_seconds("completed_at") - F.unix_seconds("started_at")
    times = jobs.groupBy(F.col("parent_key").alias("run")).agg(F.sum(took).alias("seconds"))
    return runs.join(times, "run", "left").groupBy("repository", "workflow", "day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("conclusion") == "failure").alias("failed"),
        F.coalesce(F.sum("seconds"), F.lit(0)).alias("job_seconds"))


def workflow_health_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which workflows of which repositories fail, and what they cost, day by day."""
    return workflow_health(read_table(spark, base_dir, "api_pages"))


def api_page_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed pages that cannot be used, with the reason."""
    from tidewater.sources.api_pages import quarantine

    return quarantine(read_table(spark, base_dir, "api_pages"))


# ------------------------------------------------------------------ sync

def sync(spark: SparkSession, pages: DataFrame, cursors: DataFrame, dest: str,
         start_date: dt.datetime = START_DATE, lookback_days: int = 1) -> DataFrame:
    """One scheduled run: upsert the five tables and their child tables into
    ``dest``, then write the new cursors.  Returns per table the distinct
    keys loaded and the failed parent pages."""
    from tidewater.sinks.upsert import upsert_with_children

    from tidewater.session import checkpoint_root

    checkpoint_root(spark)
    repos = load_repositories(pages).materialized()
    commits = load_commits(pages, cursors, start_date, lookback_days).materialized()
    runs = load_workflow_runs(pages, cursors, start_date, lookback_days).materialized()
    jobs = load_workflow_jobs(pages, runs.table.select("id")).materialized()
    pulls = load_pull_requests(pages, cursors, start_date, lookback_days).materialized()
    loaded = [repos, commits, runs, jobs, pulls]
    summary = []
    for ld in loaded:
        n = upsert_with_children(spark, join_path(dest, ld.resource.name), ld.table,
                                 ld.children, ld.resource.key)
        failed = failed_pages(pages, ld.resource.name).count()
        summary.append((ld.resource.name, n, failed))
    cur = new_cursors(pages, cursors, loaded)
    VersionedTable(spark, join_path(dest, "_cursors")).update(
        lambda old: cur if old is None else
        old.join(cur, ["resource", "parent_key"], "left_anti").unionByName(cur))
    return spark.createDataFrame(summary, "table_name string, rows_loaded bigint, "
                                          "failed_parents bigint")


def github_sync_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A full incremental GitHub run into a fresh destination."""
    pages, cursors = _inputs(spark, base_dir)
    return sync(spark, pages, cursors, scratch_path(spark, "github"))
