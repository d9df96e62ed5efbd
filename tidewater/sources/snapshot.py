"""Snapshots of source tables: catalog order, text fallback, range reads.

A snapshot reads a whole table once.  Against a live database it is a JDBC
read split into key ranges (``range_predicates``) so executors read in
parallel; columns whose types the reader does not support are cast to text
in the query itself.  Against a landed copy (Parquet) the same catalog rules
order and cast the columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Postgres data types a snapshot reads natively (lower-case catalog names).
PG_SUPPORTED = frozenset({
    "bool", "boolean", "int2", "smallint", "int4", "int", "integer", "int8",
    "bigint", "float4", "real", "float8", "double precision", "numeric",
    "decimal", "text", "bpchar", "char", "varchar", "character varying",
    "bytea", "date", "time", "time without time zone", "timestamp",
    "timestamp without time zone", "timestamptz", "timestamp with time zone",
    "uuid", "json", "jsonb",
})
#: Postgres numeric types whose arrays are also read natively.
PG_NUMERIC_ARRAY_ELEMENTS = frozenset({
    "int2", "smallint", "int4", "int", "integer", "int8", "bigint", "float4",
    "real", "float8", "double precision", "numeric", "decimal",
})
#: MySQL data types a snapshot reads natively.
MYSQL_SUPPORTED = frozenset({
    "tinyint", "smallint", "mediumint", "int", "integer", "bigint", "float",
    "double", "decimal", "numeric", "char", "varchar", "text", "tinytext",
    "mediumtext", "longtext", "binary", "varbinary", "blob", "tinyblob",
    "mediumblob", "longblob", "date", "time", "datetime", "timestamp", "year",
    "json", "boolean", "bool", "bit",
})


def _pg_array_element(t):
    return F.when(t.endswith("[]"), F.expr("substring(__t, 1, length(__t) - 2)")) \
        .when(t.startswith("_"), F.expr("substring(__t, 2)"))


def text_fallback(catalog: DataFrame) -> DataFrame:
    """Per base-table column: ``as_text`` when its type is off the list."""
    t = F.lower(F.trim(F.col("data_type")))
    base = catalog.where(F.col("table_type") == "BASE TABLE").withColumn("__t", t)
    elem = _pg_array_element(F.col("__t"))
    pg_ok = F.col("__t").isin(*sorted(PG_SUPPORTED)) | \
        F.coalesce(elem.isin(*sorted(PG_NUMERIC_ARRAY_ELEMENTS)), F.lit(False))
    my_ok = F.col("__t").isin(*sorted(MYSQL_SUPPORTED))
    supported = F.when(F.col("source") == "postgres", pg_ok).otherwise(my_ok)
    return base.select("source", "table_schema", "table_name", "column_name",
                       "ordinal_position", (~supported).alias("as_text"))


def catalog_columns_of(catalog: DataFrame, source: str, schema: str, table: str):
    """(column_name, ordinal, as_text) rows of one table, in ordinal order.

    A table's catalog rows are at most its width, so they are collected.
    """
    rows = (text_fallback(catalog)
            .where((F.col("source") == source) & (F.col("table_schema") == schema)
                   & (F.col("table_name") == table))
            .dropDuplicates(["column_name"])
            .select("column_name", "ordinal_position", "as_text").collect())
    return sorted(rows, key=lambda r: r.ordinal_position)


def ordered_snapshot(data: DataFrame, catalog: DataFrame, source: str, schema: str,
                     table: str, cast_text: bool = True) -> DataFrame:
    """A landed table's columns in catalog order, then its other columns;
    catalog columns it lacks are left out; off-list types read as text."""
    cat = catalog_columns_of(catalog, source, schema, table)
    names = [r.column_name for r in cat if r.column_name in data.columns]
    text = {r.column_name for r in cat if r.as_text}
    rest = [c for c in data.columns if c not in names]
    cols = [F.col(c).cast("string").alias(c) if cast_text and c in text else F.col(c)
            for c in names + rest]
    return data.select(*cols)


def quote_ident(name: str, dialect: str = "postgres") -> str:
    """Quote an identifier: double quotes for Postgres, backticks for MySQL."""
    if dialect == "mysql":
        return "`" + name.replace("`", "``") + "`"
    return '"' + name.replace('"', '""') + '"'


def snapshot_query(schema: str, table: str, columns: list[tuple[str, bool]],
                   dialect: str = "postgres") -> str:
    """``SELECT`` of a table with off-list columns cast to text in the
    database (``::text`` or ``CAST(.. AS CHAR)``)."""
    parts = []
    for name, as_text in columns:
        q = quote_ident(name, dialect)
        if as_text:
            parts.append(f"{q}::text AS {q}" if dialect == "postgres"
                         else f"CAST({q} AS CHAR) AS {q}")
        else:
            parts.append(q)
    return (f"SELECT {', '.join(parts)} FROM {quote_ident(schema, dialect)}."
            f"{quote_ident(table, dialect)}")


def range_predicates(key: str, lower: int, upper: int, parts: int,
                     dialect: str = "postgres") -> list[str]:
    """WHERE clauses splitting a key into ``parts`` ranges.

    The first range also takes NULL keys and everything below ``lower``; the
    last takes everything from its start up, so no row is dropped or read
    twice whatever the bounds.
    """
    q = quote_ident(key, dialect)
    parts = max(1, parts)
    if upper <= lower or parts == 1:
        return [f"1=1"]
    step = max(1, (upper - lower) // parts)
    cuts = [lower + i * step for i in range(1, parts)]
    cuts = sorted(set(c for c in cuts if lower < c <= upper))
    preds = [f"{q} < {cuts[0]} OR {q} IS NULL"]
    for lo, hi in zip(cuts, cuts[1:]):
        preds.append(f"{q} >= {lo} AND {q} < {hi}")
    preds.append(f"{q} >= {cuts[-1]}")
    return preds


def jdbc_snapshot(spark: SparkSession, url: str, query: str, key: str, lower: int,
                  upper: int, parts: int, properties: dict | None = None,
                  fetchsize: int = 10_000, dialect: str = "postgres") -> DataFrame:
    """Read a snapshot query over JDBC as ``parts`` parallel key ranges."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetchsize))
    table = f"({query}) AS snapshot"
    preds = range_predicates(key, lower, upper, parts, dialect)
    return spark.read.jdbc(url, table, predicates=preds, properties=props)
