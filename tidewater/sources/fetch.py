"""Fetching paginated API responses into a landed pages table.

Each request row (one parent: an organisation, a repository, a run, an
issue, or a time slice of a busy repository) is fetched page by page inside
an Arrow-batched ``mapInArrow`` task.  Parallelism comes from the requests:
one parent's page chain is sequential, so the request table is spread over
``partitions`` tasks (which also bounds the concurrent load on the API).
Every response becomes a row of the pages table; a failure becomes a row
with ``error`` set, and one parent's failure never stops the others.

The transport is the caller's: a picklable callable
``transport(path, params) -> (status, body)``.  Authentication, retries and
rate limits belong to it.  Because Spark may run a task again, pages should
be landed (written) before anything reads them.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGES_SCHEMA = ("resource string, parent_key string, slice int, page int, "
                "body string, error string")
_ARROW = pa.schema([("resource", pa.string()), ("parent_key", pa.string()),
                    ("slice", pa.int32()), ("page", pa.int32()),
                    ("body", pa.string()), ("error", pa.string())])


@dataclass(frozen=True)
class Paging:
    """How an endpoint pages.

    ``kind``: ``page`` (``page`` parameter, stop on an empty page), ``offset``
    (``startAt``/``maxResults``, stop at ``total``), ``offset_no_total`` (stop
    on an empty page), ``link`` (follow ``next_field`` until absent) or
    ``token`` (pass ``token_field`` back as ``token_param`` until absent).
    ``records`` names the field holding the records (None: the root array).
    ``newest_first`` names the time that records are sorted by, the latest first: paging
    then ends at the first page whose records are all older than the request's bound.
    """
    kind: str = "page"
    page_size: int = 100
    records: str | None = None
    next_field: str = "nextPage"
    token_field: str = "nextPageToken"
    token_param: str = "nextPageToken"
    newest_first: str | None = None


def _records(body, field):
    if field is None:
        return body if isinstance(body, list) else []
    return (body.get(field) or []) if isinstance(body, dict) else []


def _instant(text: str | None) -> dt.datetime | None:
    try:
        found = dt.datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return found if found.tzinfo else found.replace(tzinfo=dt.timezone.utc)


def older_than(bound: dt.datetime, paging: Paging) -> Callable:
    """Whether no record of a page is from ``bound`` or later."""
    def stop(body) -> bool:
        times = [_instant(r.get(paging.newest_first)) for r in _records(body, paging.records)]
        return bool(times) and all(t is not None and t < bound for t in times)
    return stop


def fetch_chain(transport: Callable, path: str, params: dict, paging: Paging,
                stop: Callable | None = None):
    """Yield (page, body, error) for one request's page chain.

    A chain that cannot be followed to its end, because a body is broken or a
    link or token comes up again, ends with an error, so that no cursor moves
    past what is missing."""
    params = dict(params)
    page, start = 1, 0
    url, followed = path, set()
    while True:
        q = dict(params)
        if paging.kind == "page":
            q.update(page=page, per_page=paging.page_size)
        elif paging.kind in ("offset", "offset_no_total"):
            q.update(startAt=start, maxResults=paging.page_size)
        try:
            status, text = transport(url, q)
        except Exception as exc:
            yield page, None, f"{type(exc).__name__}: {exc}"
            return
        if status >= 400:
            yield page, text, f"HTTP {status}"
            return
        try:
            body = json.loads(text)
        except (TypeError, ValueError) as exc:
            yield page, text, f"broken body: {exc}"
            return
        yield page, text, None
        recs = _records(body, paging.records)
        if stop is not None and stop(body):
            return
        if paging.kind in ("page", "offset_no_total") and not recs:
            return
        if paging.kind == "offset":
            start += len(recs)
            total = body.get("total") if isinstance(body, dict) else None
            if not recs or (total is not None and start >= total):
                return
        elif paging.kind == "offset_no_total":
            start += len(recs)
        elif paging.kind == "link":
            nxt = body.get(paging.next_field) if isinstance(body, dict) else None
            if not nxt:
                return
            if nxt in followed:
                yield page + 1, None, f"link comes up again: {nxt}"
                return
            followed.add(nxt)
            url, params = nxt, {}
        elif paging.kind == "token":
            tok = body.get(paging.token_field) if isinstance(body, dict) else None
            if not tok:
                return
            if tok in followed:
                yield page + 1, None, f"token comes up again: {tok}"
                return
            followed.add(tok)
            params[paging.token_param] = tok
        page += 1


def fetch_pages(requests: DataFrame, transport: Callable, paging: Paging | dict[str, Paging],
                stop: Callable | None = None, partitions: int | None = None) -> DataFrame:
    """Fetch every request's pages into the landed pages table.

    ``requests`` has resource, parent_key, slice, path, params (a JSON object as text)
    and may have bound, a time.  ``paging`` may differ by resource.  Returns rows shaped
    like the pages table, those of a request as soon as it is done.
    """
    parts = partitions or requests.sparkSession.sparkContext.defaultParallelism

    def run(batches):
        for batch in batches:
            for resource, parent, slice_, path, params, bound in zip(*(c.to_pylist() for c in batch.columns)):
                how = paging[resource] if isinstance(paging, dict) else paging
                ends = stop
                if ends is None and how.newest_first and bound is not None:
                    ends = older_than(dt.datetime.fromtimestamp(bound / 1e6, dt.timezone.utc), how)
                pages = [(resource, parent, slice_, page, body, error) for page, body, error in
                         fetch_chain(transport, path, json.loads(params or "{}"), how, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, f.type) for column, f in zip(zip(*pages), _ARROW)], schema=_ARROW)

    bound = F.unix_micros("bound") if "bound" in requests.columns else F.lit(None).cast("long")
    req = requests.select("resource", "parent_key", F.col("slice").cast("int"), "path", "params",
                          bound.alias("bound")).repartition(parts)
    return req.mapInArrow(run, PAGES_SCHEMA)
