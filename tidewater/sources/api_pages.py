"""Landed API pages: quarantine, de-duplication and record extraction.

A landing process stores one API response per row (resource, parent key,
slice, page, body, error).  Pages can fail, be landed twice, or be cut off
mid-JSON.  Records are pulled out JVM-side: ``from_json`` with an
``array<string>`` schema returns every element's raw JSON text, so a record
is never re-serialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_COLUMNS = ["resource", "parent_key", "slice", "page", "body", "error"]

#: Field holding the records, by resource; other resources return a root
#: array.
RECORD_FIELDS = {
    "workflow_runs": "workflow_runs",
    "workflow_jobs": "jobs",
    "issues": "issues",
    "issue_changelogs": "values",
    "issue_fields": "values",
    "statuses": "values",
}


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Identical page rows (all six columns equal) count once."""
    return pages.select(*PAGE_COLUMNS).dropDuplicates(PAGE_COLUMNS)


def page_problem() -> Column:
    """'error', 'no_body', 'bad_json' or NULL for a usable page."""
    return (F.when(F.col("error").isNotNull(), F.lit("error"))
            .when(F.col("body").isNull(), F.lit("no_body"))
            # A variant has a size limit and unique keys, which valid JSON need not.
            .when(F.coalesce(F.try_parse_json("body").cast("string"), F.get_json_object("body", "$")).isNull()
                  & (F.trim("body") != "null"), F.lit("bad_json")))


def quarantine(pages: DataFrame) -> DataFrame:
    """Pages that cannot be used, with the reason."""
    return (distinct_pages(pages).withColumn("reason", page_problem())
            .where(F.col("reason").isNotNull())
            .select("resource", "parent_key", "slice", "page", "reason", "error"))


def usable_pages(pages: DataFrame) -> DataFrame:
    return distinct_pages(pages).where(page_problem().isNull())


def record_array(resource: Column, body: Column) -> Column:
    """The records array of a page body, by resource."""
    expr = F.from_json(body, "array<string>")
    for res, field in sorted(RECORD_FIELDS.items()):
        expr = F.when(resource == res,
                      F.from_json(body, f"struct<`{field}`:array<string>>")[field]) \
            .otherwise(expr)
    return expr


def page_records(pages: DataFrame, resources: list[str] | None = None,
                 paging: bool = False) -> DataFrame:
    """One row per record of every usable page, with ``pos`` its index.

    With ``paging`` the page's ``startAt``, ``total`` and ``nextPage`` fields
    are added (parsed once per page, before the records are exploded).
    """
    usable = usable_pages(pages)
    if resources:
        usable = usable.where(F.col("resource").isin(*resources))
    meta = []
    if paging:
        body = F.col("body")
        usable = usable.select(
            "*", page_meta(body, "startAt", "bigint").alias("start_at"),
            page_meta(body, "total", "bigint").alias("total"),
            page_meta(body, "nextPage", "string").alias("next_page"))
        meta = ["start_at", "total", "next_page"]
    recs = usable.select("resource", "parent_key", "slice", "page", *meta,
                         F.posexplode(record_array(F.col("resource"), F.col("body")))
                         .alias("pos", "record"))
    return recs.select("resource", "parent_key", "slice", "page",
                       F.col("pos").cast("int").alias("pos"), "record", *meta)


def page_meta(body: Column, field: str, ddl: str) -> Column:
    """A top-level paging field (``total``, ``startAt``, ``nextPage``)."""
    return F.from_json(body, f"struct<`{field}`:{ddl}>")[field]


def until_first_page(records: DataFrame, pages: DataFrame, stop: Column,
                     inclusive: bool = True) -> DataFrame:
    """Keep records of pages up to the first page (per resource, parent and
    slice) for which ``stop`` holds; ``stop`` is evaluated on ``pages``."""
    keys = ["resource", "parent_key", "slice"]
    first = (pages.where(stop).groupBy(*keys).agg(F.min("page").alias("__stop"))
             .select(*[F.col(k).alias(f"__f_{k}") for k in keys], "__stop"))
    j = records.join(first, [records[k].eqNullSafe(first[f"__f_{k}"]) for k in keys], "left")
    j = j.drop(*[f"__f_{k}" for k in keys])
    limit = (F.col("page") <= F.col("__stop")) if inclusive else (F.col("page") < F.col("__stop"))
    return j.where(F.col("__stop").isNull() | limit).drop("__stop")


def latest_occurrence(df: DataFrame, keys: list[str], first: list[Column] | None = None) -> DataFrame:
    """One row per key: the greatest ``first`` values, then the latest
    (slice, page, pos)."""
    order = list(first or []) + [F.col("slice"), F.col("page"), F.col("pos")]
    rank = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    cols = df.columns
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), rank).alias("__w"))
            .select(*[F.col(f"__w.{c}").alias(c) for c in cols]))

