"""Schema evolution: widening a stored table to take new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, ByteType, DataType, DateType, DecimalType, DoubleType, FloatType,
    IntegerType, LongType, MapType, ShortType, StringType, StructType, TimestampNTZType,
    TimestampType)

_INTEGRAL = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 20}
_NESTED = (ArrayType, MapType, StructType)


class SchemaConflict(TypeError):
    """Two types of one column cannot widen to a common type."""


def wider_type(a: DataType, b: DataType, where: str = "") -> DataType:
    """The narrowest type holding both ``a`` and ``b`` (numeric and time
    widening only); anything else is a conflict."""
    if a == b:
        return a
    ia, ib = type(a) in _INTEGRAL, type(b) in _INTEGRAL
    if ia and ib:
        return a if _INTEGRAL[type(a)] >= _INTEGRAL[type(b)] else b
    if isinstance(a, DecimalType) or isinstance(b, DecimalType):
        if (isinstance(a, DecimalType) or ia) and (isinstance(b, DecimalType) or ib):
            da = a if isinstance(a, DecimalType) else DecimalType(_INTEGRAL[type(a)], 0)
            db = b if isinstance(b, DecimalType) else DecimalType(_INTEGRAL[type(b)], 0)
            scale = max(da.scale, db.scale)
            digits = max(da.precision - da.scale, db.precision - db.scale)
            if digits + scale > 38:
                raise SchemaConflict(f"{where}: {a.simpleString()} and {b.simpleString()} "
                                     "need more than 38 digits")
            return DecimalType(digits + scale, scale)
    numeric = (FloatType, DoubleType)
    if (isinstance(a, numeric) or ia or isinstance(a, DecimalType)) and \
            (isinstance(b, numeric) or ib or isinstance(b, DecimalType)):
        return DoubleType()
    times = (DateType, TimestampType, TimestampNTZType)
    if isinstance(a, times) and isinstance(b, times):
        if isinstance(a, TimestampType) or isinstance(b, TimestampType):
            return TimestampType()
        return TimestampNTZType()
    raise SchemaConflict(f"{where}: cannot widen {a.simpleString()} and {b.simpleString()}")


def common_types(a: DataFrame, b: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both frames with equal types in the columns that they share: the wider
    type where one exists, else text (JSON for nested values)."""
    types_a, types_b = ({f.name: f.dataType for f in df.schema.fields} for df in (a, b))
    wider = {}
    for name in types_a.keys() & types_b.keys():
        if types_a[name] != types_b[name]:
            try:
                wider[name] = wider_type(types_a[name], types_b[name])
            except SchemaConflict:
                wider[name] = StringType()

    def cast(df: DataFrame, types: dict) -> DataFrame:
        return df.withColumns({
            name: F.to_json(name) if isinstance(to, StringType) and isinstance(types[name], _NESTED)
            else F.col(name).cast(to) for name, to in wider.items()})

    return cast(a, types_a), cast(b, types_b)


def evolve(stored: DataFrame, incoming: DataFrame, table: str = "table") -> DataFrame:
    """Stored rows and incoming rows in one widened schema.

    Columns: the stored ones in their order, then incoming columns the stored
    table lacks, in incoming order.  A column in both takes the wider type;
    values a row's source lacks are NULL.  A conflict fails naming the table
    and column.
    """
    s_types = {f.name: f.dataType for f in stored.schema.fields}
    i_types = {f.name: f.dataType for f in incoming.schema.fields}
    order = list(stored.columns) + [c for c in incoming.columns if c not in s_types]
    types = {}
    for c in order:
        if c in s_types and c in i_types:
            types[c] = wider_type(s_types[c], i_types[c], f"{table}.{c}")
        else:
            types[c] = s_types.get(c) or i_types[c]

    def shaped(df: DataFrame, have: dict) -> DataFrame:
        return df.select(*[(F.col(c) if c in have else F.lit(None)).cast(types[c]).alias(c)
                           for c in order])

    return shaped(stored, s_types).unionByName(shaped(incoming, i_types))
