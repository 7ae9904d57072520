"""Data-quality checks.

Every check returns its violating rows (or groups) as a DataFrame, so a
failure count is ``count()`` of the result and the rows themselves can be
stored for inspection. NULL handling follows the usual rules of declared
tests: a NULL is only a violation for the not-null check.

Table-level suites (:func:`schema_test_counts`) compute all not-null counts
of one table in a single aggregate pass and each uniqueness test as one
grouped count; :func:`quality_summary` turns counts into pass / warn / error.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ranking import with_previous


class QualityGateError(RuntimeError):
    """Raised when a check's failures exceed its error threshold."""


# ---------------------------------------------------------------------------
# generic checks

def check_not_null(df: DataFrame, column: str, keep: list[str] | None = None) -> DataFrame:
    """Rows whose ``column`` is NULL (an empty or blank string is not NULL)."""
    return df.where(F.col(column).isNull()).select(*(keep or df.columns))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value held by more than one row, with its count ``n``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Each distinct non-NULL value outside ``values`` with its count ``n``."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(*values)).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")))


def check_not_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Each forbidden value that occurs, with its count ``n``; NULL passes."""
    return (df.where(F.col(column).isin(*values)).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str,
                        keep: list[str] | None = None) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row (anti join)."""
    parents = parent.select(F.col(field).alias("_parent_key"))
    orphans = (child.where(F.col(column).isNotNull())
               .join(parents, F.col(column) == F.col("_parent_key"), "left_anti"))
    return orphans.select(*(keep or child.columns))


def check_relationships_where(child: DataFrame, column: str, parent: DataFrame, field: str,
                              child_where: Column | None = None,
                              parent_where: Column | None = None,
                              keep: list[str] | None = None) -> DataFrame:
    """:func:`check_relationships` after filtering each side."""
    if child_where is not None:
        child = child.where(child_where)
    if parent_where is not None:
        parent = parent.where(parent_where)
    return check_relationships(child, column, parent, field, keep)


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each tuple of ``columns`` held by more than one row; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def _counts(df: DataFrame, by: list[str] | None, name: str) -> DataFrame:
    if by:
        return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.count(F.lit(1)).alias(name))


def _compare_counts(a: DataFrame, b: DataFrame, by: list[str] | None, failures,
                    missing_as_zero: bool = False) -> DataFrame:
    ca, cb = _counts(a, by, "a_rows"), _counts(b, by, "b_rows")
    if by:
        cond = reduce(lambda x, y: x & y, [ca[c].eqNullSafe(cb[c]) for c in by])
        if missing_as_zero:
            joined = ca.join(cb, cond, "full").select(
                *[F.coalesce(ca[c], cb[c]).alias(c) for c in by],
                F.coalesce(F.col("a_rows"), F.lit(0).cast("bigint")).alias("a_rows"),
                F.coalesce(F.col("b_rows"), F.lit(0).cast("bigint")).alias("b_rows"))
        else:
            joined = ca.join(cb, cond, "inner").select(*[ca[c] for c in by], "a_rows", "b_rows")
    else:
        joined = ca.crossJoin(cb)  # two one-row counts
    return joined.withColumn("failures", failures(F.col("a_rows"), F.col("b_rows")))


def check_equal_rowcount(a: DataFrame, b: DataFrame, by: list[str] | None = None,
                         missing_as_zero: bool = False) -> DataFrame:
    """Row counts per group (or overall); failures = absolute difference.

    A group present on one side only passes, unless ``missing_as_zero``
    counts it as 0 rows on the other side.
    """
    return _compare_counts(a, b, by, lambda x, y: F.abs(x - y), missing_as_zero)


def check_fewer_rows(a: DataFrame, b: DataFrame, by: list[str] | None = None,
                     missing_as_zero: bool = False) -> DataFrame:
    """``a`` must have fewer rows than ``b``: failures = excess, or 1 when equal."""
    return _compare_counts(a, b, by, lambda x, y: F.when(x > y, x - y)
                           .when(x == y, F.lit(1).cast("bigint")).otherwise(F.lit(0).cast("bigint")),
                           missing_as_zero)


def check_equality(a: DataFrame, b: DataFrame, columns: list[str],
                   precision: int | None = None) -> DataFrame:
    """Distinct rows present on one side only, tagged ``side`` 'a' or 'b'.

    Numeric columns are rounded to ``precision`` places first when given.
    """
    def prepare(df):
        cols = []
        for c in columns:
            dtype = df.schema[c].dataType.typeName()
            if precision is not None and dtype in ("double", "float", "decimal"):
                cols.append(F.round(F.col(c), precision).alias(c))
            else:
                cols.append(F.col(c))
        return df.select(*cols)
    pa, pb = prepare(a), prepare(b)
    only_a = pa.subtract(pb).select(F.lit("a").alias("side"), *columns)
    only_b = pb.subtract(pa).select(F.lit("b").alias("side"), *columns)
    return only_a.unionByName(only_b)


def equality_failures(a: DataFrame, b: DataFrame, diff: DataFrame) -> DataFrame:
    """Failure count of :func:`check_equality`: differing rows plus the count gap."""
    counts = a.agg(F.count(F.lit(1)).alias("_a")).crossJoin(b.agg(F.count(F.lit(1)).alias("_b")))
    return (diff.agg(F.count(F.lit(1)).alias("_d")).crossJoin(counts)
            .select((F.col("_d") + F.abs(F.col("_a") - F.col("_b"))).alias("failures")))


def check_cardinality_equality(a: DataFrame, column: str, b: DataFrame, field: str,
                               name: str | None = None) -> DataFrame:
    """(value, count) pairs present on one side only; NULL counts as a value."""
    name = name or column
    ca = a.groupBy(F.col(column).alias(name)).agg(F.count(F.lit(1)).alias("n"))
    cb = b.groupBy(F.col(field).alias(name)).agg(F.count(F.lit(1)).alias("n"))
    return (ca.subtract(cb).select(F.lit("a").alias("side"), name, "n")
            .unionByName(cb.subtract(ca).select(F.lit("b").alias("side"), name, "n")))


def check_at_least_one(df: DataFrame, column: str, by: list[str] | None = None) -> DataFrame:
    """Groups (or the whole table) without any non-NULL value of ``column``.

    Ungrouped, an empty table is a violation.
    """
    if by:
        return (df.groupBy(*by).agg(F.count(column).alias("_n"))
                .where(F.col("_n") == 0).select(*by))
    return df.agg(F.count(column).alias("non_null")).where(F.col("non_null") == 0)


def check_not_constant(df: DataFrame, column: str, by: list[str] | None = None) -> DataFrame:
    """Groups whose non-NULL values are all one value (all-NULL groups pass)."""
    by = by or []
    agg = df.groupBy(*by).agg(F.count_distinct(column).alias("_d"), F.min(column).alias(column))
    return agg.where(F.col("_d") == 1).select(*by, column)


def check_not_empty_string(df: DataFrame, columns: list[str], key: list[str],
                           trim: bool = True) -> DataFrame:
    """Rows and columns whose text is '' (after trimming spaces by default).

    All columns are tested in one scan: each row is unpivoted to
    (column_name, value) pairs before filtering.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = df.selectExpr(*[f"`{k}`" for k in key], f"stack({len(columns)}, {pairs}) as (column_name, value)")
    value = F.trim(F.col("value")) if trim else F.col("value")
    return long.where(F.col("value").isNotNull() & (value == ""))


def check_recency(latest_by_source: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Sources whose ``latest`` time is older than ``as_of - hours``.

    ``latest_by_source`` holds one row per source with its greatest time
    (NULL for an empty source, which passes).
    """
    bound = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(hours)} HOURS")
    return latest_by_source.where(F.col("latest") < bound)


def check_recency_by_group(df: DataFrame, column: str, by: str, as_of: dt.date, days: int = 7) -> DataFrame:
    """Groups whose latest ``column`` falls on a date before ``as_of - days``.

    Only dates are compared, so the time of day never matters. NULL times are
    ignored; a group without any other time passes. NULL is a group of its own.
    """
    threshold = F.lit(as_of - dt.timedelta(days=days))
    latest = df.groupBy(by).agg(F.to_date(F.max(column)).alias("latest_date"))
    return latest.where(F.col("latest_date") < threshold).withColumn("threshold", threshold)


def latest_times(tables: dict[str, DataFrame], column: str, name: str = "entity") -> DataFrame:
    """One row per table: its name and greatest ``column`` (one aggregate each)."""
    parts = [df.agg(F.max(column).alias("latest")).select(F.lit(n).alias(name), "latest")
             for n, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def check_not_null_proportion(df: DataFrame, column: str, at_least: float = 0.0,
                              at_most: float = 1.0, by: list[str] | None = None) -> DataFrame:
    """Groups whose share of non-NULL ``column`` lies outside [at_least, at_most]."""
    by = by or []
    share = (F.count(column) / F.count(F.lit(1))).cast("double").alias("share")
    agg = df.groupBy(*by).agg(share)
    return agg.where((F.col("share") < at_least) | (F.col("share") > at_most))


def check_accepted_range(df: DataFrame, column: str, min_value=None, max_value=None,
                         inclusive: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Rows whose value lies outside the optional bounds; NULL passes."""
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < min_value) if inclusive else (c <= min_value))
    if max_value is not None:
        bad = bad | ((c > max_value) if inclusive else (c >= max_value))
    return df.where(bad).select(*(keep or df.columns))


def check_expression(df: DataFrame, predicate: Column, keep: list[str] | None = None) -> DataFrame:
    """Rows where ``predicate`` is false; NULL (unknown) passes."""
    return df.where(~predicate).select(*(keep or df.columns))


def check_exclusive_ranges(df: DataFrame, lower: str, upper: str, by: list[str],
                           gaps: str = "allowed", zero_length: bool = False,
                           open_upper=None, keep: list[str] | None = None) -> DataFrame:
    """Ranges of one group that overlap, or break the ``gaps`` rule.

    ``gaps``: ``not_allowed`` (each upper must equal the next lower),
    ``allowed`` (upper <= next lower) or ``required`` (upper < next lower).
    A row with a NULL bound, or with lower >= upper (> when zero-length
    ranges are allowed), is a violation. ``open_upper`` replaces NULL upper
    bounds first (an open-ended current version).
    """
    lo = F.col(lower)
    hi = F.coalesce(F.col(upper), F.lit(open_upper)) if open_upper is not None else F.col(upper)
    w = Window.partitionBy(*by).orderBy(lo)
    staged = df.withColumn("_lo", lo).withColumn("_hi", hi).withColumn("_next", F.lead(lo).over(w))
    bad_bounds = F.col("_lo").isNull() | F.col("_hi").isNull() | (
        (F.col("_lo") > F.col("_hi")) if zero_length else (F.col("_lo") >= F.col("_hi")))
    if gaps == "not_allowed":
        bad_next = F.col("_hi") != F.col("_next")
    elif gaps == "required":
        bad_next = F.col("_hi") >= F.col("_next")
    else:
        bad_next = F.col("_hi") > F.col("_next")
    bad = bad_bounds | (F.col("_next").isNotNull() & bad_next)
    return staged.where(bad).select(*(keep or df.columns))


def check_sequential(df: DataFrame, column: str, step=1, by: list | None = None,
                     order: Column | str | None = None, keep: list[str] | None = None,
                     interval: str | None = None) -> DataFrame:
    """Rows whose value is not the previous value plus ``step``.

    With ``interval`` (e.g. ``'1 HOUR'``) the column is a time and the step
    is that interval. The first row of each group passes. Without groups, all
    rows are one sequence, which is checked in ranges side by side.
    """
    order_col = F.col(order) if isinstance(order, str) else (order if order is not None else F.col(column))
    if by:
        staged = df.withColumn(f"previous_{column}", F.lag(column).over(Window.partitionBy(*by).orderBy(order_col)))
    else:
        staged = with_previous(df, column, order_col, f"previous_{column}")
    expected = (F.col(f"previous_{column}") + F.expr(f"INTERVAL {interval}")) if interval \
        else (F.col(f"previous_{column}") + F.lit(step))
    bad = F.col(f"previous_{column}").isNotNull() & (F.col(column) != expected)
    return staged.where(bad).select(*(keep or staged.columns))


# ---------------------------------------------------------------------------
# business rules

def check_revenue_positive(sales: DataFrame) -> DataFrame:
    """Sales lines with revenue zero or below; NULL revenue passes."""
    return sales.where(F.col("revenue") <= 0).select("order_item_id", "revenue")


def check_milestone_order(lifecycle: DataFrame,
                          milestones: tuple = ("ordered_at", "paid_at", "shipped_at", "delivered_at"),
                          keep: list[str] | None = None) -> DataFrame:
    """Orders where a milestone precedes the one directly before it.

    A comparison with a NULL side is not a violation, so a missing milestone
    between two others hides their inversion.
    """
    bad = reduce(lambda x, y: x | y, [F.col(b) < F.col(a) for a, b in zip(milestones, milestones[1:])])
    return lifecycle.where(bad).select(*(keep or ["order_id"]))


def near(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose ``keys`` are those of one of ``groups``, and a few others.

    Rows are matched by at most 65,536 hash values, which fit every task, so none
    is shuffled.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(1 << 16)).alias("_place")
    return rows.select("*", place).join(F.broadcast(groups.select(place).distinct()), "_place", "left_semi").select(*rows.columns)


def members(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose ``keys`` are those of one of ``groups``; NULLs are equal. With few groups, hardly any row is shuffled."""
    wanted = groups.select(*[F.col(k).alias(f"_wanted_{k}") for k in keys])
    return near(rows, groups, keys).join(
        wanted, reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_wanted_{k}")) for k in keys]), "left_semi")


def check_negative_stock(inventory: DataFrame, after_first_inflow: bool = True) -> DataFrame:
    """Days with negative end-of-day stock.

    With ``after_first_inflow`` only days strictly after a pair's first day
    with positive net units count, and pairs without such a day never fail.
    Stock stays the same for many days, so a pair's negative days travel as one
    row per stock and span of 63 days, with a bit for each day. Spans in which a
    day is repeated travel day by day. The table is read once, as all measures of
    a span stay together in one struct.
    """
    cols = ["product_id", "store_id", "snapshot_date", "end_of_day_stock"]
    negative = F.col("end_of_day_stock") < 0
    if not after_first_inflow:
        return inventory.where(negative).select(*cols)
    span = ["product_id", "store_id", "end_of_day_stock", "_span"]
    bit = F.expr("shiftleft(1L, pmod(unix_date(snapshot_date), 63))")
    days = inventory.where((negative | (F.col("units_moved") > 0)) & F.col("snapshot_date").isNotNull()).select(
        "product_id", "store_id", "end_of_day_stock", F.expr("cast(floor(unix_date(snapshot_date) / 63) as int)").alias("_span"),
        F.when(negative, bit).otherwise(0).alias("_days"), F.when(F.col("units_moved") > 0, F.col("snapshot_date")).alias("_inflow"))
    spans = days.groupBy(*span).agg(F.struct(F.bit_or("_days").alias("days"), F.count_if(F.col("_days") != 0).alias("n"),
                                             F.min("_inflow").alias("inflow")).alias("_all"))
    once = F.col("_all.n") == F.bit_count("_all.days")
    whole = spans.select(*span, F.when(once, F.col("_all.days")).otherwise(0).alias("_days"), F.col("_all.inflow").alias("_inflow"))
    first = F.min("_inflow").over(Window.partitionBy("product_id", "store_id"))
    return (whole.unionByName(members(days, spans.where(~once), span)).withColumn("_first", first)
            .where(F.col("_first").isNotNull() & (F.col("_days") != 0))
            .select("*", F.explode(F.expr("filter(sequence(0, 62), i -> getbit(_days, i) = 1)")).alias("_day"))
            .withColumn("snapshot_date", F.expr("date_from_unix_date(_span * 63 + _day)"))
            .where(F.col("snapshot_date") > F.col("_first")).select(*cols))


# ---------------------------------------------------------------------------
# declared test suites and the summary

@dataclass(frozen=True)
class ColumnTest:
    """A declared test: ``not_null``, ``unique``, ``accepted_values`` or ``relationships``."""

    model: str
    column: str
    test: str
    values: tuple = ()
    parent: str | None = None
    parent_field: str | None = None
    where: str | None = None


SUMMARY_COLUMNS = ["model", "column_name", "test", "failures"]


def value_places(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value with a group and a bit; equal values share both.

    Keys that differ only at their end, such as those of consecutive days or
    numbers, share a group of up to 64 and differ in their bit.
    """
    value, text = F.col(column), df.schema[column].dataType.typeName() == "string"
    if text:
        # The last two characters as hexadecimal digits; others may share a bit.
        codes = [F.ascii(F.substring(value, at, 1)) for at in (-2, -1)]
        high, low = [c.bitwiseAND(F.lit(15)) + F.shiftright(c, 6) * 9 for c in codes]
        number = high * 16 + low
        group = F.xxhash64(F.left(value, F.length(value) - 2), F.shiftright(number, 6))
    else:
        number, group = F.lit(0), F.xxhash64(value)
    return (df.where(value.isNotNull()).select(value.alias("_value"), group.alias("_group"), number.alias("_number"))
            .select("_value", "_group", F.expr("shiftleft(1L, _number & 63)").alias("_bit")))


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """One row with the number of non-null values that occur more than once.

    Values are first counted in groups (:func:`value_places`): a group with as many
    bits as rows repeats none. Only values of other groups, and a few that come
    with them, are shuffled and compared; in a unique column there are hardly any.
    """
    values = value_places(df, column)
    groups = values.groupBy("_group").agg(F.bit_or("_bit").alias("_bits"), F.count("*").alias("_n"))
    return (near(values, groups.where(F.col("_n") > F.bit_count("_bits")), ["_group"])
            .groupBy("_value").agg(F.count("*").alias("_n")).where("_n > 1").agg(F.count("*").alias("failures")))


def orphan_rows(df: DataFrame, column: str, parent: DataFrame, parent_field: str) -> DataFrame:
    """One row with the number of rows whose non-null ``column`` is no key of ``parent``; rows are counted per key first."""
    counted = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_key")).agg(F.count("*").alias("_n"))
    return (counted.join(parent.select(F.col(parent_field).alias("_key")), "_key", "left_anti")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("failures")))


def schema_test_counts(models: dict[str, DataFrame], tests: list[ColumnTest]) -> DataFrame:
    """Failure count of every declared test, one row per test.

    The not-null tests of one model share one pass; every other test reads
    one column. Failures: NULL rows (not_null), repeated non-NULL values
    (unique), distinct values outside the list (accepted_values), orphan rows
    (relationships).
    """
    parts: list[DataFrame] = []
    by_model: dict[str, list[ColumnTest]] = {}
    for t in tests:
        by_model.setdefault((t.model, t.where), []).append(t)
    for (model, where), model_tests in by_model.items():
        df = models[model] if where is None else models[model].where(where)
        required = [t.column for t in model_tests if t.test == "not_null"]
        if required:
            one = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(required)])
            stack = ", ".join(f"'{c}', 'not_null', `_{i}`" for i, c in enumerate(required))
            parts.append(one.selectExpr(f"'{model}' as model",
                                        f"stack({len(required)}, {stack}) as (column_name, test, failures)"))
        for t in model_tests:
            if t.test == "unique":
                counted = repeated_values(df, t.column)
            elif t.test == "relationships":
                counted = orphan_rows(df, t.column, models[t.parent], t.parent_field)
            elif t.test == "accepted_values":
                counted = check_accepted_values(df, t.column, list(t.values)).agg(
                    F.count(F.lit(1)).alias("failures"))
            else:
                continue
            parts.append(counted.select(F.lit(t.model).alias("model"), F.lit(t.column).alias("column_name"),
                                        F.lit(t.test).alias("test"), "failures"))
    return reduce(DataFrame.unionByName, parts).select(*SUMMARY_COLUMNS)


def quality_summary(counts: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """Add ``status``: error above ``error_after``, warn above ``warn_after``.

    ``thresholds`` maps ``(model, column_name, test)`` (column_name may be
    None for rules) to ``(warn_after, error_after)``; both default to 0.
    """
    warn, err = F.lit(0).cast("bigint"), F.lit(0).cast("bigint")
    for (model, column, test), (w, e) in (thresholds or {}).items():
        match = ((F.col("model") == model) & F.col("column_name").eqNullSafe(F.lit(column))
                 & (F.col("test") == test))
        warn = F.when(match, F.lit(w).cast("bigint")).otherwise(warn)
        err = F.when(match, F.lit(e).cast("bigint")).otherwise(err)
    status = (F.when(F.col("failures") > err, F.lit("error"))
              .when(F.col("failures") > warn, F.lit("warn")).otherwise(F.lit("pass")))
    return counts.withColumn("status", status)


def enforce(summary: DataFrame) -> DataFrame:
    """Fail the job when any check has status ``error``; return the summary."""
    errors = summary.where(F.col("status") == "error").select("model", "column_name", "test", "failures")
    bad = errors.collect()  # one row per declared check at most
    if bad:
        listed = "; ".join(f"{r.model}.{r.column_name}:{r.test}={r.failures}" for r in bad)
        raise QualityGateError(f"quality checks failed: {listed}")
    return summary
