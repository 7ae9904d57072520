"""Deterministic keys: surrogate keys of dimensions and facts, content hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text written in place of a NULL field so that rows with NULLs still get a key.
NULL_TOKEN = "_surrogate_key_null_"


def timestamp_text(col: Column | str) -> Column:
    """A time as key text: UTC ``yyyy-MM-dd HH:mm:ss.SSSSSS`` (always six digits)."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def _as_key_text(col: Column, dtype: T.DataType | None) -> Column:
    if isinstance(dtype, T.TimestampType):
        return timestamp_text(col)
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    return col.cast("string")


def surrogate_key(*cols: Column | str, null_token: str | None = NULL_TOKEN,
                  types: list | None = None) -> Column:
    """MD5 (lowercase hex) of the fields' text joined by ``-``.

    A NULL field is written as ``null_token`` (or as the empty string when
    ``null_token`` is None). Integers use their plain decimal text, so
    ``('ORD-1', 'PRD-1', 2)`` hashes ``'ORD-1-PRD-1-2'``.
    """
    token = F.lit("" if null_token is None else null_token)
    parts = []
    for i, c in enumerate(cols):
        column = F.col(c) if isinstance(c, str) else c
        dtype = types[i] if types else None
        parts.append(F.coalesce(_as_key_text(column, dtype), token))
    return F.md5(F.concat_ws("-", *parts))


def with_surrogate_key(df: DataFrame, name: str, cols: list[str],
                       null_token: str | None = NULL_TOKEN) -> DataFrame:
    """Add column ``name`` holding :func:`surrogate_key` of ``cols``."""
    types = [df.schema[c].dataType for c in cols]
    return df.withColumn(name, surrogate_key(*cols, null_token=null_token, types=types))


def key_of(*columns: Column | str) -> Column:
    """One number for the key columns of a row, by which stored rows are replaced.

    Rows that share a number, such as those with a missing and an empty id, are always
    replaced and rebuilt together, so equal numbers of different keys do no harm.
    A number per row is found several times faster than a text.
    """
    return F.xxhash64(*[F.coalesce(c, F.lit("")) for c in columns])


def content_hash(variant: Column) -> Column:
    """SHA-256 of a JSON value rendered with sorted keys.

    ``to_json`` of a VARIANT object writes keys in sorted order, so two
    records with the same fields in a different order hash the same.
    """
    return F.sha2(F.to_json(variant), 256)
