"""Dimensions: the calendar, two type-2 dimensions and three type-1 lookups."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import surrogate_key, timestamp_text


@dataclass(frozen=True)
class Calendar:
    """The warehouse's calendar range, both ends included."""

    start: dt.date = dt.date(2023, 1, 1)
    end: dt.date = dt.date(2025, 12, 31)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1 if self.end >= self.start else 0


DEFAULT_CALENDAR = Calendar()


def full_name(first: str, last: str):
    """First and last name joined by one space; NULL if either is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def dim_date(spark: SparkSession, holidays: DataFrame,
             calendar: Calendar = DEFAULT_CALENDAR, pad_names: bool = True) -> DataFrame:
    """One row per calendar day with keys, parts, English names and flags.

    ``day_of_week`` counts Sunday as 0; ``week_of_year`` is the ISO week.
    Month and day names are right-padded to nine characters unless
    ``pad_names`` is False. A day listed twice in ``holidays`` is one row.
    The table has exactly ``calendar.days`` rows, so it is broadcast to the
    holiday lookup and to every fact that needs it.
    """
    days = (spark.range(0, calendar.days, numPartitions=1)
            .select(F.date_add(F.lit(calendar.start), F.col("id").cast("int")).alias("d")))
    holiday_days = (holidays.select(F.col("holiday_date").alias("d"))
                    .where((F.col("d") >= F.lit(calendar.start)) & (F.col("d") <= F.lit(calendar.end)))
                    .distinct().withColumn("_holiday", F.lit(True)))
    d = F.col("d")

    def name(pattern):
        text = F.date_format(d, pattern)
        return F.rpad(text, 9, " ") if pad_names else text

    out = days.join(F.broadcast(holiday_days), on="d", how="left").select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("calendar_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month_number"),
        name("MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_abbr"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        name("EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.coalesce(F.col("_holiday"), F.lit(False)).alias("is_public_holiday"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    )
    return out


def dim_customer(history: DataFrame) -> DataFrame:
    """Type-2 customers: version key, full name, validity and current flag."""
    return history.select(
        surrogate_key("customer_id", timestamp_text("valid_from")).alias("customer_sk"),
        "customer_id", "first_name", "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        "email", "phone", "segment", "tier", "address", "city", "state", "is_deleted",
        "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
    )


def dim_product(history: DataFrame) -> DataFrame:
    """Type-2 products with gross margin and markup percentage on cost.

    ``margin_pct`` = (price - cost) / cost x 100 to two places, only when
    cost is positive: a markup on cost, not a margin on price.
    """
    margin = F.col("selling_price") - F.col("cost_price")
    markup = F.when(F.col("cost_price") > 0,
                    F.round(margin * F.lit(100) / F.col("cost_price"), 2))
    return history.select(
        surrogate_key("product_id", timestamp_text("valid_from")).alias("product_sk"),
        "product_id", "sku", "product_name", "category", "sub_category", "brand", "supplier",
        "cost_price", "selling_price",
        margin.cast("decimal(13,2)").alias("gross_margin"),
        markup.cast("decimal(12,2)").alias("margin_pct"),
        "is_deleted", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def dim_store(stores: DataFrame) -> DataFrame:
    """Type-1 stores: the current record with a surrogate key."""
    return stores.select(
        surrogate_key("store_id").alias("store_sk"), "store_id", "store_name", "city", "state",
        "address", "phone", "manager_name", "opened_date",
    )


def dim_employee(employees: DataFrame) -> DataFrame:
    """Type-1 employees with full name; deleted staff and unknown stores stay."""
    return employees.select(
        surrogate_key("employee_id").alias("employee_sk"), "employee_id", "store_id",
        "first_name", "last_name", full_name("first_name", "last_name").alias("full_name"),
        "email", "role", "hired_date", "is_deleted",
    )


def dim_payment_method(methods: DataFrame) -> DataFrame:
    """Type-1 payment method lookup."""
    return methods.select(
        surrogate_key("payment_method_id").alias("payment_method_sk"), "payment_method_id",
        "method_name", "provider", "is_digital",
    )
