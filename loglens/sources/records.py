"""Comma-separated person records loaded into typed tables.

The text is not CSV: quotes are literal, extra fields are ignored and an
empty name stays ``''``.  A line is valid when it has at least as many
fields as the schema and every typed field converts strictly (optional
``-`` and ASCII digits, within range).  Invalid lines fail the job by
default; the ``drop`` policy leaves them out instead.

Schemas come either from a record class, in declared field order with
``int`` as a 32-bit integer and ``Optional`` marking nullable fields, or from
a caller-supplied ``StructType``.  Declared non-null fields are enforced on
the values, never just asserted in the schema.
"""

from __future__ import annotations

import dataclasses
import types
import typing
from dataclasses import dataclass
from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.fields import COMMA, split_all, with_split
from loglens.functions.numbers import strict_int, strict_long

POLICIES = ("fail", "drop")


@dataclass(frozen=True)
class Person:
    """A person row: id and age are required 32-bit integers, the name may be null."""
    id: int
    name: Optional[str]
    age: int


_PY_TO_SPARK = {int: T.IntegerType(), str: T.StringType(), float: T.DoubleType(), bool: T.BooleanType()}


def schema_of(record: type) -> T.StructType:
    """``StructType`` of a dataclass, fields in declared order.

    ``int`` maps to a 32-bit integer; ``Optional[X]`` is nullable, any other
    annotation is not.
    """
    hints = typing.get_type_hints(record)
    fields = []
    for f in dataclasses.fields(record):
        hint = hints[f.name]
        nullable = False
        args = typing.get_args(hint)
        if typing.get_origin(hint) in (typing.Union, types.UnionType) and type(None) in args:
            nullable = True
            hint = next(a for a in args if a is not type(None))
        if hint not in _PY_TO_SPARK:
            raise TypeError(f"unsupported field type {hint!r} for {f.name}")
        fields.append(T.StructField(f.name, _PY_TO_SPARK[hint], nullable))
    return T.StructType(fields)


def _convert(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.IntegerType):
        return strict_int(text)
    if isinstance(data_type, T.LongType):
        return strict_long(text)
    if isinstance(data_type, T.StringType):
        return text
    return text.try_cast(data_type)


_DEFAULTS = {T.IntegerType: 0, T.LongType: 0, T.StringType: "", T.DoubleType: 0.0, T.BooleanType: False}


def _declared_non_null(value: Column, data_type: T.DataType) -> Column:
    # Rows reaching this point passed the value check, so the fallback is
    # never taken; it only lets Catalyst declare the column non-null.
    return F.coalesce(value, F.lit(_DEFAULTS[type(data_type)]).cast(data_type))


def load_delimited(lines: DataFrame, schema: T.StructType, policy: str = "fail",
                   delimiter: str = COMMA) -> DataFrame:
    """Lines split on ``delimiter`` into the columns of ``schema``, by position.

    Every field must be present and convert to its type, whatever its
    declared nullability; under ``fail`` the first invalid line raises an
    error naming it, under ``drop`` it is left out.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    lines, f = with_split(lines, delimiter, "f", keep=("line",)), F.col("f")
    values = [_convert(F.get(f, i), sf.dataType).alias(sf.name) for i, sf in enumerate(schema.fields)]
    parsed = lines.select(F.col("line"), F.size(f).alias("_n"), *values)
    valid = F.col("_n") >= len(schema.fields)
    for sf in schema.fields:
        valid = valid & F.col(sf.name).isNotNull()
    if policy == "drop":
        checked = parsed.where(valid)
    else:
        checked = parsed.withColumn("_ok", F.when(valid, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid record line: "), F.col("line"))))).where(F.col("_ok"))
    cols = [F.col(sf.name) if sf.nullable else _declared_non_null(F.col(sf.name), sf.dataType).alias(sf.name)
            for sf in schema.fields]
    return checked.select(*cols)


def load_records(lines: DataFrame, record: type = Person, policy: str = "fail") -> DataFrame:
    """Lines as rows of the record class ``record``."""
    return load_delimited(lines, schema_of(record), policy)


# Run-time schema with only the id nullable, as a caller might supply it.
PERSON_SCHEMA_ID_NULLABLE = T.StructType([
    T.StructField("id", T.IntegerType(), True),
    T.StructField("name", T.StringType(), False),
    T.StructField("age", T.IntegerType(), False),
])

NULL_TEXT = "\\N"


def load_lenient(lines: DataFrame, schema: T.StructType, delimiter: str = COMMA) -> DataFrame:
    """Delimited lines read the way a delimited catalog table reads its files.

    Every line gives a row.  A missing field or ``\\N`` is null, and numbers
    that do not convert strictly are null; text is kept as written, so
    ``''`` stays empty and a carriage return stays in place.
    """
    f = split_all(F.col("line"), delimiter)
    cols = []
    for i, sf in enumerate(schema.fields):
        raw = F.get(f, i)
        raw = F.when(raw != F.lit(NULL_TEXT), raw)
        cols.append(_convert(raw, sf.dataType).cast(sf.dataType).alias(sf.name))
    return lines.select(*cols)
