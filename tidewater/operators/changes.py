"""Change records of one Postgres table.

A change record is the table's columns plus ``_op`` (I, U, D), ``_lsn`` (the
message position), ``_commit_lsn`` (its transaction's commit position) and
``_deleted_ts`` (commit time, deletes only).  Inserts and updates carry the
new tuple, deletes the key.  An update whose old key differs from its new key
also deletes the old key at the same position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.pgtypes import placeholder, text_to_type
from tidewater.operators.relations import (
    TargetTable, bind_schema, in_memory, relation_messages, relation_spans, resolve_target)
from tidewater.operators.transactions import SEQ_RANGE, decoded_changes, distinct_by_lsn, message_headers, placed_changes

@dataclass
class BoundLog:
    """A log's committed, de-duplicated changes bound to their relations."""
    changes: DataFrame
    spans: DataFrame

    def target(self, table_schema: str, table_name: str) -> TargetTable:
        return resolve_target(self.spans, table_schema, table_name)

    def of_table(self, table_schema: str, table_name: str) -> DataFrame:
        return self.changes.where((F.col("table_schema") == table_schema)
                                  & (F.col("table_name") == table_name))


def bound_log(messages: DataFrame, committed_only: bool = True,
              width: int = SEQ_RANGE, distinct: bool = True,
              table: tuple[str, str] | list[tuple[str, str]] | None = None,
              late_relations: bool = False, relations: DataFrame | None = None) -> BoundLog:
    """Decode, place in transactions, drop replays and bind schemas.

    With ``committed_only`` the changes of transactions without a Commit are
    left out.  With ``distinct`` replayed deliveries (same lsn) count once.
    A merge may skip that shuffle: a replay is the same change at the same
    position, so the per-key winner is the same with or without it.  With
    ``table`` (schema, name), or a list of such, only the changes of relations that were
    ever called so are decoded; the ids come from the few Relation messages.  A change with no earlier
    Relation message fails the job, whatever its table; with ``late_relations``
    it is bound to the relation's first one.  ``relations`` holds the Relation messages if they
    are kept apart from the log.
    """
    spans = in_memory(relation_spans(relation_messages(messages if relations is None else relations), late_relations))
    ids = None
    if table is not None:
        if not late_relations:
            _check_relations(messages, spans)
        ids = [r[0] for r in spans.where(is_table([table] if isinstance(table, tuple) else table))
               .select("relation_id").distinct().collect()]
    ch = placed_changes(messages, width, relation_ids=ids)
    if committed_only:
        ch = ch.where(F.col("commit_lsn").isNotNull())
    if distinct:
        ch = distinct_by_lsn(ch)
    return BoundLog(bind_schema(decoded_changes(ch), spans), spans)


def is_table(names: list[tuple[str, str]]) -> Column:
    """Whether a row's table_schema and table_name are among ``names``."""
    return F.struct("table_schema", "table_name").isin(*[
        F.struct(F.lit(schema).alias("table_schema"), F.lit(name).alias("table_name")) for schema, name in names])


def _check_relations(messages: DataFrame, spans: DataFrame) -> None:
    """Fail if a relation's first change comes before its first Relation message."""
    first = (message_headers(messages).where(F.col("tag").isin("I", "U", "D"))
             .groupBy(F.col("relation_id").alias("of")).agg(F.min("seq").alias("first_seq")))
    known = spans.groupBy("relation_id").agg(F.min("valid_from_seq").alias("known_from"))
    early = first.join(known, F.col("of") == F.col("relation_id"), "left").where(
        F.col("known_from").isNull() | (F.col("first_seq") < F.col("known_from"))).first()
    if early:
        raise ValueError(f"change at seq {early['first_seq']} names relation {early['of']} "
                         "before any Relation message")


def _key_changed(target: TargetTable) -> Column:
    old, new = F.col("old_values"), F.col("values")
    if not target.keys:
        return F.lit(False)
    differs = [~old[k].eqNullSafe(new[k]) for k in target.keys]
    cond = differs[0]
    for d in differs[1:]:
        cond = cond | d
    return (F.col("tag") == "U") & old.isNotNull() & cond


def change_images(bound: DataFrame, target: TargetTable) -> DataFrame:
    """One row per change image: the change itself, plus a delete of the old
    key for key-changing updates.  Columns: the bound columns plus ``_op`` and
    ``__image`` (the map of text values for this image)."""
    key_change = _key_changed(target)
    main = F.struct(F.col("tag").alias("op"), F.col("values").alias("vals"),
                    F.col("toasted").alias("toasted"))
    old = F.struct(F.lit("D").alias("op"), F.col("old_values").alias("vals"),
                   F.array().cast("array<string>").alias("toasted"))
    images = F.when(key_change, F.array(main, old)).otherwise(F.array(main))
    return (bound.withColumn("__img", F.explode(images))
            .withColumn("_op", F.col("__img.op"))
            .withColumn("__image", F.col("__img.vals"))
            .withColumn("toasted", F.col("__img.toasted"))
            .drop("__img"))


def typed_values(target: TargetTable, image: str = "__image",
                 keys_only_on_delete: bool = True) -> list[Column]:
    """Typed target columns from an image map; on deletes only key columns
    are kept when ``keys_only_on_delete``."""
    out = []
    is_delete = F.col("_op") == "D"
    for c in target.columns:
        v = text_to_type(F.col(image)[c.name], c.spark_type)
        if keys_only_on_delete and not c.is_key:
            v = F.when(~is_delete, v)
        out.append(v.cast(c.spark_type).alias(c.name))
    return out


def change_records(log: BoundLog, table_schema: str, table_name: str,
                   target: TargetTable | None = None) -> DataFrame:
    """Typed change records of one table (see module docstring).

    Unchanged TOAST cells are NULL and listed in ``toasted``.
    """
    target = target or log.target(table_schema, table_name)
    imgs = change_images(log.of_table(table_schema, table_name), target)
    return imgs.select(
        *typed_values(target),
        "_op", F.col("lsn").alias("_lsn"), F.col("commit_lsn").alias("_commit_lsn"),
        F.when(F.col("_op") == "D", F.col("commit_ts")).alias("_deleted_ts"),
        "toasted")


def rejected_cells(target: TargetTable, names: list[str], image: str = "values") -> Column:
    """Names (in ``names`` order) of cells that hold text but did not convert."""
    checks = []
    for n in names:
        c = target.column(n)
        raw = F.col(image)[n]
        conv = text_to_type(raw, c.spark_type)
        checks.append(F.when(raw.isNotNull() & conv.isNull(), F.lit(n)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull()) if checks \
        else F.array().cast("array<string>")


def with_delete_placeholders(records: DataFrame, target: TargetTable,
                             version_columns: Column | None = None) -> DataFrame:
    """Opt-in: on delete rows, replace NULL cells by each type's placeholder.

    ``version_columns`` (an array of names per row) limits the replacement to
    the columns of the schema version in force; other columns stay NULL.
    """
    is_delete = F.col("_op") == "D"
    out = records
    for c in target.columns:
        fill = placeholder(c.type_oid, c.spark_type).cast(c.spark_type)
        cond = is_delete & F.col(c.name).isNull()
        if version_columns is not None:
            cond = cond & F.array_contains(version_columns, c.name)
        out = out.withColumn(c.name, F.when(cond, fill).otherwise(F.col(c.name)))
    return out
