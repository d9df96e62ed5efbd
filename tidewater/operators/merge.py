"""Applying change records: latest per key, merges, histories, upserts.

Per-key selection uses ``groupBy(key).agg(max_by(...))`` rather than a
``row_number`` window: the aggregation is combined map-side, so a key that
holds a large share of the changes never lands whole in one task.  A merge is
one full outer join of the stored table with one winning change per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.carry import carry_forward

#: Sorts below every real position so that snapshot rows (NULL position)
#: lose to any change.
NULL_POSITION = -(1 << 62)

#: Default width, in WAL bytes, of the position ranges used to split a hot
#: key's history when looking up earlier values.
LSN_RANGE = 1 << 26


def position(col: str = "_lsn") -> Column:
    """A position with NULL sorting lowest."""
    return F.coalesce(F.col(col), F.lit(NULL_POSITION))


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` (compared in list
    order).  Rows whose key has a NULL part are kept as their own keys."""
    cols = df.columns
    rank = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), rank).alias("__w"))
            .select(*[F.col(f"__w.{c}").alias(c) for c in cols]))


def fill_unchanged(records: DataFrame, key: str | list[str], columns: list[str],
                   fallback: DataFrame | None = None,
                   width: int = LSN_RANGE) -> DataFrame:
    """Fill unchanged-TOAST cells from the key's previous value.

    For each column named in a row's ``toasted`` list the value comes from
    the latest earlier (by ``_lsn``) insert or update of the same key that
    carried the column, else from ``fallback`` (a table keyed by ``key``, one column or more),
    else stays NULL.  Adds ``filled``: false when some toasted cell found no
    earlier value.  ``fallback`` rows join the lookup as the earliest
    carriers of their keys, so no separate join is needed; the lookup splits
    each key's history into position ranges, so a hot key is spread over
    many tasks.
    """
    if not columns:
        return records.withColumn("filled", F.lit(True))
    keys = [key] if isinstance(key, str) else list(key)
    data = records.withColumn("__fb_row", F.lit(False))
    if fallback is not None:
        types = {f.name: f.dataType for f in records.schema.fields}
        fb = fallback.select(
            *[F.col(k).cast(types[k]).alias(k) for k in keys],
            *[(F.col(c) if c in fallback.columns else F.lit(None)).cast(types[c]).alias(c)
              for c in columns])
        fb = fb.withColumn("_op", F.lit("S")).withColumn("_lsn", F.lit(NULL_POSITION)) \
            .withColumn("toasted", F.array().cast("array<string>")) \
            .withColumn("__fb_row", F.lit(True))
        data = data.unionByName(fb, allowMissingColumns=True)
    carriers = [(c, f"__prev_{c}") for c in columns]
    values = {tmp: F.when((F.col("_op") != "D") & ~F.array_contains(F.col("toasted"), c),
                          F.struct(F.col(c).alias("v")))
              for c, tmp in carriers}
    out = carry_forward(data, "_lsn", values, keys=keys, width=width,
                        include_current=False).where(~F.col("__fb_row"))
    filled = F.lit(True)
    for c, tmp in carriers:
        is_t = F.array_contains(F.col("toasted"), c)
        out = out.withColumn(c, F.when(is_t, F.col(f"{tmp}.v")).otherwise(F.col(c)))
        filled = filled & (~is_t | F.col(tmp).isNotNull())
    return out.withColumn("filled", filled).drop("__fb_row", *[t for _, t in carriers])


def merge_changes(stored: DataFrame, changes: DataFrame, keys: list[str],
                  columns: list[str], keep_tombstones: bool = False) -> DataFrame:
    """Apply change records to a stored table.

    Per key the change with the highest (``_lsn``, ``_ord`` if present) wins.
    It applies only when its position is above the stored row's (NULL
    lowest): a delete removes the key, anything else replaces the row.
    Deleting an unknown key does nothing; stored rows without changes stay.
    Returns ``columns`` (which must include ``_lsn``).

    Stored rows and changes are unioned and reduced with one
    ``groupBy(key).agg(max_by(...))``: a single shuffle, combined map-side,
    in which a stored row beats a change at the same position.

    With ``keep_tombstones`` a winning delete stays as a row with
    ``_deleted`` true (and ``stored`` may hold such rows), so that a later
    batch's older change cannot bring a deleted key back; readers drop
    tombstones.
    """
    if not keys:
        raise ValueError("a table without a primary key cannot be merged; "
                         "load it append-only")
    has_ord = "_ord" in changes.columns
    cols = list(columns) + (["_deleted"] if keep_tombstones else [])
    s = stored
    if keep_tombstones and "_deleted" not in s.columns:
        s = s.withColumn("_deleted", F.lit(False))
    stored_op = F.when(F.col("_deleted"), "D").otherwise("S") if keep_tombstones else F.lit("S")
    s = s.select(*cols, stored_op.alias("_op"), F.lit(1).alias("__prio"),
                 F.lit(0).alias("__ord"))
    c = changes.select(*[F.col(x) for x in columns],
                       *([(F.col("_op") == "D").alias("_deleted")] if keep_tombstones else []),
                       "_op", F.lit(0).alias("__prio"),
                       (F.col("_ord") if has_ord else F.lit(0)).cast("int").alias("__ord"))
    both = s.unionByName(c)
    order = [position("_lsn"), F.col("__prio"), F.col("__ord")]
    win = latest_per_key(both, keys, order)
    if not keep_tombstones:
        win = win.where(F.col("_op") != "D")
    return win.select(*cols)


def history_current(history: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's current state from an append-only history.

    The latest row by (``_lsn`` NULL lowest, ``_load_id``, ``_row_id``)
    decides; a row with ``_deleted_ts`` set means the key is absent.
    """
    order = [position("_lsn"), F.col("_load_id"), F.col("_row_id")]
    latest = latest_per_key(history, keys, order)
    return latest.where(F.col("_deleted_ts").isNull())


def history_as_of(history: DataFrame, keys: list[str], at_position: int) -> DataFrame:
    """The table as it stood at log position ``at_position``."""
    upto = history.where(F.col("_lsn").isNull() | (F.col("_lsn") <= F.lit(at_position)))
    return history_current(upto, keys)


def history_compacted(history: DataFrame, keys: list[str], at_position: int | None) -> DataFrame:
    """The history without the states that ended at or before ``at_position``.

    Each key keeps its last row up to that position, unless it marks a delete, and every
    later one; of rows at one position the last by (``_load_id``, ``_row_id``) stays.  Without a
    position all rows count as old.  The current state, and the state at any position from
    ``at_position`` on, read as before."""
    later = F.when(F.col("_lsn") > F.lit(at_position), F.col("_lsn"))
    last = latest_per_key(history.withColumn("__later", later), [*keys, "__later"],
                          [position("_lsn"), F.col("_load_id"), F.col("_row_id")])
    return last.where(F.col("__later").isNotNull() | F.col("_deleted_ts").isNull()).drop("__later")


def history_differences(history: DataFrame, snapshot: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """What must be appended to a history for its current state to equal ``snapshot``.

    One row per key that differs in ``columns``, where NULL equals NULL: the snapshot's values,
    or with ``gone`` true the history's last ones if the snapshot lacks the key."""
    old = history_current(history, [key]).select(F.col(key).alias("__key"), F.struct(key, *columns).alias("__old"))
    new = snapshot.select(F.struct(F.col(key), *[F.col(c).cast(history.schema[c].dataType).alias(c) for c in columns]).alias("__new"))
    both = old.join(new, F.col("__key") == F.col(f"__new.{key}"), "full_outer")
    row = F.coalesce("__new", "__old")
    return both.where(~F.col("__old").eqNullSafe(F.col("__new"))).select(
        *[row[c].alias(c) for c in [key, *columns]], F.col("__new").isNull().alias("gone"))


def history_versions(history: DataFrame, key: str, columns: list[str],
                     width: int = LSN_RANGE) -> DataFrame:
    """Versions of each key with the positions between which they were valid.

    Of the rows of a key at one position the last by (``_load_id``, ``_row_id``)
    counts.  ``valid_to`` is exclusive, and NULL for the current version.
    ``changed_columns`` names those of ``columns`` that differ from the row
    before; it is empty for a first row and after a delete.  Neighbouring rows
    are looked up range by range, so a hot key is spread over many tasks."""
    rows = latest_per_key(history, [key, "_lsn"], [F.col("_load_id"), F.col("_row_id")])
    state = F.struct(F.col("_deleted_ts").isNotNull().alias("deleted"), *columns)
    rows = carry_forward(
        rows.withColumn("__at", position("_lsn")), "__at",
        {"__before": state, "__next": F.col("_lsn")}, keys=[key], width=width,
        include_current=False, directions={"__next": True})
    differs = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("__before")[c]), F.lit(c)) for c in columns]))
    first = F.col("__before").isNull() | F.col("__before.deleted")
    return rows.where(F.col("_deleted_ts").isNull()).select(
        key, *columns, F.col("_lsn").alias("valid_from"), F.col("__next").alias("valid_to"),
        F.col("__next").isNull().alias("is_current"),
        F.when(first, F.array().cast("array<string>")).otherwise(differs).alias("changed_columns"))


def upsert(stored: DataFrame, incoming: DataFrame, keys: list[str],
           incoming_order: Column | None = None) -> DataFrame:
    """One row per key: the incoming row when the key is incoming, else the
    stored one.  Among incoming duplicates the greatest ``incoming_order``
    (default: input order) wins.  Adds ``source``: 'incoming' or 'stored'."""
    if not keys:
        raise ValueError("a table without a primary key cannot be upserted")
    order = incoming_order if incoming_order is not None else F.monotonically_increasing_id()
    inc = incoming.withColumn("__ord", order)
    inc = latest_per_key(inc, keys, [F.col("__ord")]).drop("__ord")
    cols = [c for c in stored.columns]
    extra = [c for c in inc.columns if c not in cols]
    kept = stored.join(inc.select(*keys), keys, "left_anti")
    return (kept.withColumn("source", F.lit("stored"))
            .unionByName(inc.withColumn("source", F.lit("incoming")),
                         allowMissingColumns=True)
            .select(*cols, *extra, "source"))
