"""Postgres column types: OID to Spark type, text to typed values.

Changes arrive as text cells.  The destination type of a column comes from
its type OID and modifier in the Relation message; the conversion is a single
``select`` of ``try_cast`` expressions, so a cell that cannot be converted
(``NaN`` numerics, ``infinity`` timestamps) becomes NULL and can be reported
instead of failing the load.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type OIDs of the built-in Postgres types the mapping distinguishes.
BOOL, BYTEA, INT8, INT2, INT4, TEXT, JSON, FLOAT4, FLOAT8 = 16, 17, 20, 21, 23, 25, 114, 700, 701
VARCHAR, DATE, TIME, TIMESTAMP, TIMESTAMPTZ, NUMERIC, JSONB = 1043, 1082, 1083, 1114, 1184, 1700, 3802


#: Fixed-width types, which Postgres stores inline and never TOASTs:
#: boolean, int8, int2, int4, float4, float8, date, time, timestamp,
#: timestamptz.
FIXED_WIDTH_OIDS = frozenset({BOOL, INT8, INT2, INT4, FLOAT4, FLOAT8, DATE, TIME,
                              TIMESTAMP, TIMESTAMPTZ})


def numeric_precision(modifier: Column) -> Column:
    """Precision encoded in a numeric type modifier: ((m-4)>>16)&65535."""
    return F.shiftright(modifier - 4, 16).bitwiseAND(65535)


def numeric_scale(modifier: Column) -> Column:
    """Scale encoded in a numeric type modifier: (m-4)&65535."""
    return (modifier - 4).bitwiseAND(65535)


def spark_type_of(oid: Column, modifier: Column) -> Column:
    """Destination Spark type (as DDL text) of a Postgres column.

    boolean, bytea, int2/4/8 and float8 map to their Spark types; numeric to
    ``decimal(p,s)`` from the modifier, ``decimal(38,9)`` when unconstrained
    (-1) and ``string`` when wider than 38 digits; date to ``date``;
    timestamp to ``timestamp_ntz`` and timestamptz to ``timestamp``; every
    other type (text, varchar, time, json, jsonb, uuid, arrays, ...) to
    ``string``.
    """
    p = numeric_precision(modifier)
    s = numeric_scale(modifier)
    numeric = (F.when(modifier == -1, F.lit("decimal(38,9)"))
               .when(p > 38, F.lit("string"))
               .otherwise(F.format_string("decimal(%d,%d)", p, s)))
    return (F.when(oid == BOOL, "boolean").when(oid == BYTEA, "binary")
            .when(oid == INT2, "smallint").when(oid == INT4, "int")
            .when(oid == INT8, "bigint").when(oid == FLOAT8, "double")
            .when(oid == NUMERIC, numeric).when(oid == DATE, "date")
            .when(oid == TIMESTAMP, "timestamp_ntz")
            .when(oid == TIMESTAMPTZ, "timestamp")
            .otherwise("string"))


def text_to_type(text: Column, spark_type: str) -> Column:
    """Convert one Postgres text cell to ``spark_type``; NULL if it does not
    convert.  bytea arrives as ``\\x`` followed by hex digits."""
    if spark_type == "string":
        return text
    if spark_type == "binary":
        return F.when(text.startswith("\\x"),
                      F.try_to_binary(F.substring(text, 3, 1 << 30), F.lit("hex")))
    if spark_type == "boolean":
        return F.when(text == "t", F.lit(True)).when(text == "f", F.lit(False)) \
            .otherwise(text.try_cast("boolean"))
    return text.try_cast(spark_type)


#: Fixed values written into NULL cells of delete records when placeholders
#: are requested, by logical type: bigint and decimal 0, double 0.0, text '',
#: json '[0]', boolean true, binary one space byte, date 2000-01-01,
#: time '00:00:00', timestamp 2000-01-01T00:00:00 UTC.
_PLACEHOLDER_TS = _dt.datetime(2000, 1, 1, tzinfo=_dt.timezone.utc)


def placeholder(oid: int, spark_type: str) -> Column:
    """The delete placeholder for a column of the given OID and type."""
    if oid in (JSON, JSONB):
        return F.lit("[0]")
    if oid == TIME:
        return F.lit("00:00:00")
    if spark_type == "string":
        return F.lit("")
    if spark_type == "boolean":
        return F.lit(True)
    if spark_type == "binary":
        return F.lit(bytearray(b" "))
    if spark_type == "date":
        return F.lit(_dt.date(2000, 1, 1))
    if spark_type == "timestamp":
        return F.lit(_PLACEHOLDER_TS).cast("timestamp")
    if spark_type == "timestamp_ntz":
        return F.lit(_dt.datetime(2000, 1, 1)).cast("timestamp_ntz")
    if spark_type == "double":
        return F.lit(0.0)
    return F.lit(0).cast(spark_type)
