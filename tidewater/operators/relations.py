"""Relation (schema) messages of a Postgres log: versions and binding.

A change message names its relation only by id and its values only by
position.  The Relation message in force at that point of the log gives the
names.  Relation messages are few (one per table per connection, plus schema
changes), so they are decoded separately from the bulk of the log and reduced to
real changes, which every task of the lookup holds in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.pgtypes import spark_type_of
from tidewater.operators.transactions import message_tag
from tidewater.sources.pgoutput import decode_raw


#: Spans that are held in memory at most: a few hundred bytes each.
MOST_SPANS = 20_000


def public_if_empty(namespace: Column) -> Column:
    """An empty namespace names the ``public`` schema."""
    return F.when(namespace == "", F.lit("public")).otherwise(namespace)


def relation_messages(messages: DataFrame) -> DataFrame:
    """Decoded Relation messages: seq, lsn, relation_id, namespace,
    relation_name, replica_identity, rel_columns (replays included)."""
    rels = messages.where(message_tag() == "R").select("seq", "lsn", "payload")
    return decode_raw(rels).select("seq", "lsn", "relation_id", "namespace",
                                   "relation_name", "replica_identity",
                                   "rel_columns")


def relation_spans(relations: DataFrame, from_start: bool = False) -> DataFrame:
    """What each relation was called and made of, with the span of the log it governs.

    A Relation message that says the same as the one before it starts no span, so there are
    as many as real changes, however often the server repeats itself.
    ``valid_to_seq`` is the seq of the relation's next span (NULL for the last);
    ``table_schema`` reads an empty namespace as public.  With ``from_start`` a relation's
    first span also governs what came before.
    """
    w = Window.partitionBy("relation_id").orderBy("seq")
    said = F.struct("namespace", "relation_name", "replica_identity", "rel_columns")
    starts = relations.withColumn("__said", said).withColumn("__before", F.lag("__said").over(w)).where(
        F.col("__before").isNull() | (F.col("__before") != F.col("__said")))
    valid_from = F.col("seq")
    if from_start:
        valid_from = F.when(F.lag("seq").over(w).isNull(), F.lit(-1)).otherwise(valid_from)
    return starts.select(
        "relation_id", "seq", valid_from.alias("valid_from_seq"),
        F.lead("seq").over(w).alias("valid_to_seq"),
        public_if_empty(F.col("namespace")).alias("table_schema"),
        F.col("relation_name").alias("table_name"), "replica_identity",
        "rel_columns")


def in_memory(spans: DataFrame, most: int = MOST_SPANS) -> DataFrame:
    """``spans`` as a local table, read from the log once.

    Spark knows its size, so joins send it to every task, which looks its changes up in
    memory: the log itself is not shuffled.  More than ``most`` spans stay distributed.
    """
    found = spans.limit(most + 1).toArrow()
    return spans if found.num_rows > most else spans.sparkSession.createDataFrame(found, spans.schema)


def schema_versions(relations: DataFrame) -> DataFrame:
    """Schema versions per relation id.

    A version starts at a Relation message whose column list (names, type
    OIDs, modifiers and key flags, in order) differs from the one in force;
    identical repeats start none.
    """
    w = Window.partitionBy("relation_id").orderBy("seq")
    marked = relations.withColumn("__prev", F.lag("rel_columns").over(w))
    starts = marked.where(F.col("__prev").isNull()
                          | (F.col("__prev") != F.col("rel_columns")))
    return starts.select(
        "relation_id", "namespace", "relation_name",
        F.row_number().over(w).alias("version"),
        F.transform("rel_columns", lambda c: c["name"]).alias("column_names"),
        F.col("seq").alias("valid_from_seq"),
        F.lead("seq").over(w).alias("valid_to_seq"),
        "rel_columns")


def version_column_types(versions: DataFrame) -> DataFrame:
    """One row per column of each schema version with its Spark type.

    ``ordinal`` is the column's 1-based position in the version.
    """
    cols = versions.select("relation_id", "version",
                           F.posexplode("rel_columns").alias("pos", "c"))
    return cols.select(
        "relation_id", "version", (F.col("pos") + 1).alias("ordinal"),
        F.col("c.name").alias("column_name"),
        F.col("c.type_oid").alias("type_oid"),
        F.col("c.type_modifier").alias("type_modifier"),
        spark_type_of(F.col("c.type_oid"), F.col("c.type_modifier")).alias("spark_type"),
        F.col("c.key").alias("is_key"))


def cells_to_map(names: Column, cells: Column) -> Column:
    """Name a tuple's cells: ``n`` cells map to NULL, ``u`` cells are left out."""
    pairs = F.zip_with(names, cells, lambda n, c: F.struct(n.alias("k"), c.alias("c")))
    kept = F.filter(pairs, lambda p: p["k"].isNotNull() & (p["c"]["kind"] != "u"))
    return F.map_from_entries(F.transform(
        kept, lambda p: F.struct(p["k"].alias("key"), p["c"]["value"].alias("value"))))


def unchanged_names(names: Column, cells: Column) -> Column:
    """Names of the cells marked unchanged (``u``) in a tuple."""
    pairs = F.zip_with(names, cells, lambda n, c: F.struct(n.alias("k"), c.alias("c")))
    return F.transform(F.filter(pairs, lambda p: p["c"]["kind"] == "u"),
                       lambda p: p["k"])


def bind_schema(changes: DataFrame, spans: DataFrame) -> DataFrame:
    """Attach to each change the Relation message in force at its seq.

    Adds table_schema, table_name, rel_columns, ``values`` (new tuple for
    I and U, old tuple for D), ``old_values`` (an update's old tuple) and
    ``toasted`` (names of unchanged cells).  A change with no earlier
    Relation message fails the job.
    """
    s = spans.select(F.col("relation_id").alias("__rid"), "valid_from_seq",
                     "valid_to_seq", "table_schema", "table_name", "rel_columns")
    cond = ((changes["relation_id"] == s["__rid"])
            & (changes["seq"] > s["valid_from_seq"])
            & (s["valid_to_seq"].isNull() | (changes["seq"] < s["valid_to_seq"])))
    joined = changes.join(s, cond, "left")
    names = F.transform("rel_columns", lambda c: c["name"])
    checked = F.when(F.col("rel_columns").isNull(), F.raise_error(F.format_string(
        "change at seq %d names relation %d before any Relation message",
        F.col("seq"), F.col("relation_id"))))
    tag = F.col("tag")
    return (joined
            .withColumn("__names", F.coalesce(names, checked.cast("array<string>")))
            .withColumn("values", F.when(tag == "D", cells_to_map(F.col("__names"), F.col("old_cells")))
                        .otherwise(cells_to_map(F.col("__names"), F.col("new_cells"))))
            .withColumn("old_values", F.when((tag == "U") & F.col("old_cells").isNotNull(),
                                             cells_to_map(F.col("__names"), F.col("old_cells"))))
            .withColumn("toasted", F.when(tag == "D", F.array().cast("array<string>"))
                        .otherwise(unchanged_names(F.col("__names"), F.col("new_cells"))))
            .drop("__rid", "valid_from_seq", "valid_to_seq", "__names"))


@dataclass(frozen=True)
class TargetColumn:
    name: str
    spark_type: str
    type_oid: int
    is_key: bool


@dataclass(frozen=True)
class TargetTable:
    """Destination schema of one relation: the union of its versions'
    columns in order of first appearance, typed by the latest version."""
    table_schema: str
    table_name: str
    columns: tuple[TargetColumn, ...]

    @property
    def keys(self) -> list[str]:
        return [c.name for c in self.columns if c.is_key]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> TargetColumn:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.table_schema}.{self.table_name} has no column {name!r}")


def resolve_target(spans: DataFrame, table_schema: str, table_name: str) -> TargetTable:
    """Collect a relation's column metadata (a few rows per schema version)
    to the driver and build its destination schema."""
    rows = (spans.where((F.col("table_schema") == table_schema)
                        & (F.col("table_name") == table_name))
            .select("seq", F.posexplode("rel_columns").alias("pos", "c"))
            .select("seq", "pos", F.col("c.name").alias("name"),
                    F.col("c.type_oid").alias("oid"), F.col("c.key").alias("key"),
                    spark_type_of(F.col("c.type_oid"), F.col("c.type_modifier")).alias("t"))
            .dropDuplicates(["seq", "pos"])
            .collect())
    if not rows:
        raise ValueError(f"no Relation message for {table_schema}.{table_name}")
    rows.sort(key=lambda r: (r.seq, r.pos))
    order: list[str] = []
    latest: dict[str, TargetColumn] = {}
    for r in rows:
        if r.name not in latest:
            order.append(r.name)
        latest[r.name] = TargetColumn(r.name, r.t, int(r.oid), bool(r.key))
    return TargetTable(table_schema, table_name, tuple(latest[n] for n in order))
