"""Flattening nested JSON records into columns and child tables.

The schema is inferred once per batch with ``schema_of_variant_agg`` (a
partial aggregation over all records), then every record is read with one
``from_json`` against a schema derived from it:

* objects within the depth limit open into ``parent__child`` columns;
* arrays directly inside an opened level leave the row for a child table;
* anything deeper, and any field whose values disagree in kind, is kept as
  JSON text (so the text ``"3"`` and the number ``3`` stay apart);
* fractional numbers read as double.

Depth 0 keeps every nested value as JSON; each further level opens one more
level of objects, so depth ``d`` opens objects down to ``d`` levels below the
record.  A resource may pin chosen paths to JSON text regardless of depth.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DataType, DecimalType, DoubleType, NullType, StringType,
    StructField, StructType, VariantType, _parse_datatype_string)

SEP = "__"


def infer_record_schema(records: DataFrame, col: str = "record") -> StructType:
    """Union schema of JSON object records (a column of JSON text)."""
    ddl = records.select(F.try_parse_json(F.col(col)).alias("v")) \
        .agg(F.expr("schema_of_variant_agg(v)")).first()[0]
    if not ddl or not ddl.startswith("OBJECT<"):
        return StructType([])
    parsed = _parse_datatype_string(ddl.replace("OBJECT<", "STRUCT<"))
    return parsed if isinstance(parsed, StructType) else StructType([])


def _scalar(dt: DataType) -> DataType:
    if isinstance(dt, DecimalType):
        return DoubleType()
    if isinstance(dt, (NullType, StructType, ArrayType)):
        return StringType()
    return dt


def _element_type(dt: DataType) -> DataType:
    """Child-table element: objects open one level, nested values are JSON."""
    if isinstance(dt, StructType):
        return StructType([StructField(f.name, _scalar(f.dataType)) for f in dt.fields])
    return _scalar(dt)


def read_schema(schema: StructType, depth: int,
                json_paths: frozenset[str] = frozenset()) -> StructType:
    """The schema ``from_json`` reads records with, for a depth limit.

    ``json_paths`` (dotted paths) are read as JSON text whatever their kind.
    """

    def conv(dt: DataType, level: int, path: str) -> DataType:
        if path in json_paths:
            return StringType()
        if isinstance(dt, StructType):
            if level <= depth:
                return StructType([StructField(f.name, conv(f.dataType, level + 1,
                                                            f"{path}.{f.name}"))
                                   for f in dt.fields])
            return StringType()
        if isinstance(dt, ArrayType):
            if level <= depth:
                return ArrayType(_element_type(dt.elementType))
            return StringType()
        return _scalar(dt)

    return StructType([StructField(f.name, conv(f.dataType, 1, f.name))
                       for f in schema.fields])


def _plain(value: Column, dt: DataType) -> Column:
    """A scalar as it is; a value of a field of mixed kinds as JSON text."""
    if isinstance(dt, VariantType):
        return F.when(~F.is_variant_null(value), F.to_json(value))
    return value


@dataclass
class Flattened:
    """A flattened table: its columns and its child tables' arrays."""
    columns: list[tuple[str, Column]] = field(default_factory=list)
    children: dict[str, Column] = field(default_factory=dict)


def flatten_columns(parsed: Column, schema: StructType, prefix: str = "") -> Flattened:
    out = Flattened()
    for f in schema.fields:
        name = f"{prefix}{f.name}"
        c = parsed[f.name]
        if isinstance(f.dataType, StructType):
            sub = flatten_columns(c, f.dataType, f"{name}{SEP}")
            out.columns.extend(sub.columns)
            out.children.update(sub.children)
        elif isinstance(f.dataType, ArrayType):
            out.children[name] = c
        else:
            out.columns.append((name, _plain(c, f.dataType)))
    return out


@dataclass
class FlatTable:
    """A flattened table whose child arrays still ride on the rows.

    Keeping the arrays on the parent row lets a caller de-duplicate parents
    first, so child tables are built from the winning occurrence only.
    """
    table: DataFrame
    columns: list[str]
    child_paths: dict[str, str]

    def main(self, df: DataFrame | None = None) -> DataFrame:
        d = self.table if df is None else df
        return d.drop(*self.child_paths.values())

    def children(self, key: str, df: DataFrame | None = None) -> dict[str, DataFrame]:
        """Child tables: one row per array element with ``parent_id`` (the
        parent's ``key``), ``idx`` and the element's fields (``value`` for
        scalar elements)."""
        d = self.table if df is None else df
        out = {}
        for path, col in self.child_paths.items():
            ex = d.select(F.col(key).alias("parent_id"),
                          F.posexplode(F.col(col)).alias("idx", "__e"))
            etype = ex.schema["__e"].dataType
            if isinstance(etype, StructType):
                cols = [_plain(F.col("__e")[f.name], f.dataType).alias(f.name)
                        for f in etype.fields]
            else:
                cols = [_plain(F.col("__e"), etype).alias("value")]
            out[path] = ex.select("parent_id", F.col("idx").cast("int").alias("idx"), *cols)
        return out


def flatten_records(records: DataFrame, depth: int, keep: list[str] | None = None,
                    schema: StructType | None = None, record_col: str = "record",
                    json_paths: frozenset[str] = frozenset()) -> FlatTable:
    """Flatten JSON records to the depth limit.

    ``keep`` names input columns carried onto the flat rows (positions,
    parent keys).  Arrays within the limit stay on the row as hidden columns
    until :meth:`FlatTable.children` explodes them.
    """
    keep = list(keep or [])
    schema = schema if schema is not None else infer_record_schema(records, record_col)
    rs = read_schema(schema, depth, json_paths)
    parsed = records.select(*keep, F.from_json(F.col(record_col), rs).alias("__r"))
    flat = flatten_columns(F.col("__r"), rs)
    names = [n for n, _ in flat.columns]
    child_cols = {path: f"__child_{i}" for i, path in enumerate(flat.children)}
    table = parsed.select(*keep, *[c.alias(n) for n, c in flat.columns],
                          *[c.alias(child_cols[p]) for p, c in flat.children.items()])
    return FlatTable(table, names, child_cols)


def apply_hints(df: DataFrame, hints: dict[str, str]) -> DataFrame:
    """Cast columns to hinted types; text is converted with ``try_cast``.

    A hint for a column the table lacks fails with the column named.
    """
    out = df
    for name, ddl in hints.items():
        if name not in out.columns:
            raise KeyError(f"hint for unknown column {name!r}")
        out = out.withColumn(name, F.col(name).cast("string").try_cast(ddl)
                             if ddl.startswith("timestamp") else F.col(name).try_cast(ddl))
    return out


def with_declared(df: DataFrame, ddl: str) -> DataFrame:
    """Add the declared columns that no record of this run carried, as NULL."""
    return df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name)
                            for f in _parse_datatype_string(ddl).fields if f.name not in df.columns])


def conform(df: DataFrame, ddl: str, others: bool = False) -> DataFrame:
    """Select a declared column list, casting each column; columns the data
    never carried are NULL of the declared type.  With ``others`` the
    undeclared columns follow as they are."""
    spec = _parse_datatype_string(ddl)
    cols = []
    for f in spec.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    rest = [c for c in df.columns if c not in spec.names] if others else []
    return df.select(*cols, *[F.col(f"`{c}`") for c in rest])
