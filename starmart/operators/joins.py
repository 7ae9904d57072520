"""Joins of facts to dimensions.

None of these hint a broadcast for data-dependent dimensions: Catalyst and
adaptive execution broadcast a side when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merge, splitting
skewed partitions (a walk-in customer, a carrier-bag product) at runtime.
Only the calendar, whose size is fixed by its date range, is broadcast by
hand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_keys(fact: DataFrame, dim: DataFrame, on: str | list[str],
                take: list[str]) -> DataFrame:
    """Left equi-join keeping every fact row; a miss gives NULL columns."""
    keys = [on] if isinstance(on, str) else list(on)
    return fact.join(dim.select(*keys, *take), on=keys, how="left")


def point_in_time_join(fact: DataFrame, versions: DataFrame, key: str, at: str,
                       take: list[str], fact_key: str | None = None) -> DataFrame:
    """Left as-of join: the version with ``valid_from <= at < valid_to``.

    A NULL ``valid_to`` is open-ended. Planned as an equi-join on the key with
    the interval as a residual predicate, so each fact row meets only the few
    versions of its own key. Every fact row is kept.
    """
    fact_key = fact_key or key
    v = versions.select(F.col(key).alias("_v_key"), F.col("valid_from").alias("_v_from"),
                        F.col("valid_to").alias("_v_to"), *take)
    cond = ((F.col(fact_key) == F.col("_v_key"))
            & (F.col("_v_from") <= F.col(at))
            & (F.col("_v_to").isNull() | (F.col(at) < F.col("_v_to"))))
    return fact.join(v, cond, "left").drop("_v_key", "_v_from", "_v_to")


def current_version_join(fact: DataFrame, versions: DataFrame, key: str,
                         take: list[str]) -> DataFrame:
    """Left join to the open (current) version of each key."""
    current = versions.where(F.col("valid_to").isNull())
    return lookup_keys(fact, current, key, take)


def date_key(ts: Column | str, start: dt.date, end: dt.date) -> Column:
    """Calendar key (``yyyymmdd``) of a time's UTC date; NULL outside the calendar.

    Equivalent to a left join on the calendar dimension, whose keys are
    exactly the ``yyyymmdd`` form of every day in ``[start, end]``, but costs
    no join at all.
    """
    day = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    key = (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")
    inside = (day >= F.lit(start)) & (day <= F.lit(end))
    return F.when(inside, key)


def role_date_keys(fact: DataFrame, roles: dict[str, str], start: dt.date,
                   end: dt.date) -> DataFrame:
    """One calendar playing several roles: ``{output_key: time_column}``."""
    return fact.withColumns({out: date_key(col, start, end) for out, col in roles.items()})
