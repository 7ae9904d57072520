"""Demand forecasts: one linear model for each series, fitted from sums."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def calendar_effects(days: list[dt.date], start: dt.date, span: int) -> np.ndarray:
    """Design matrix: constant, trend (days since ``start`` over ``span``), weekday and month levels."""
    rows = [[1.0, (d - start).days / span, *[float(d.weekday() == w) for w in range(1, 7)],
             *[float(d.month == m) for m in range(2, 13)]] for d in days]
    return np.array(rows)


def forecast_weights(start: dt.date, as_of: dt.date, horizon: int) -> tuple[int, list[dt.date], np.ndarray]:
    """Weights that turn a series' sums into its forecast, and the forecast days.

    Least squares gives ``future @ inverse(past' past) @ (past' demand)``. All but
    the last factor depend on the calendar alone, so they are the same for every
    series and worked out once.
    """
    span = (as_of - start).days + 1
    if span < 365:
        raise ValueError("the forecast needs at least one year of demand, so that every month has been seen")
    past = calendar_effects([start + dt.timedelta(days=i) for i in range(span)], start, span)
    ahead = [as_of + dt.timedelta(days=i) for i in range(1, horizon + 1)]
    return span, ahead, np.linalg.solve(past.T @ past, calendar_effects(ahead, start, span).T).T


def demand_forecast(sales: DataFrame, dim_product: DataFrame, dim_store: DataFrame, dim_date: DataFrame,
                    start: dt.date, as_of: dt.date = dt.date(2025, 12, 26), horizon: int = 28) -> DataFrame:
    """Expected units per store and category on each of the ``horizon`` days after ``as_of``.

    Every series has its own least-squares fit of daily demand on a constant, a
    trend, the weekday and the month, over all days from ``start``; days without
    sales count as 0. Such a fit needs only nineteen sums of a series, which are
    added up before the shuffle: a store with a third of all sales costs one row
    per task, and no day without sales is ever written out.
    """
    span, ahead, weights = forecast_weights(start, as_of, horizon)
    day, units = F.col("calendar_date"), F.col("quantity").cast("bigint")
    sold = (sales.select("product_sk", "store_sk", "order_date_key", "quantity")
            .join(F.broadcast(dim_date.where(day <= F.lit(as_of)).select(F.col("date_key").alias("order_date_key"), day)), "order_date_key")
            .join(dim_product.select("product_sk", "category"), "product_sk")
            .join(dim_store.select("store_sk", "store_id"), "store_sk"))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("double")

    sums = [total(units), total(units * F.date_diff(day, F.lit(start))) / span,
            *[total(F.when(F.weekday(day) == w, units)) for w in range(1, 7)],
            *[total(F.when(F.month(day) == m, units)) for m in range(2, 13)]]
    series = sold.groupBy("store_id", "category").agg(F.array(*sums).alias("sums"))
    future = F.array(*[F.struct(F.lit(d).alias("day"), F.array(*map(F.lit, map(float, row))).alias("weights"))
                       for d, row in zip(ahead, weights)])
    fitted = F.aggregate(F.zip_with("sums", "f.weights", lambda s, w: s * w), F.lit(0.0), lambda a, b: a + b)
    return (series.withColumn("f", F.explode(future))
            .select("store_id", "category", F.col("f.day").alias("forecast_date"), fitted.alias("fitted"))
            .select("store_id", "category", "forecast_date",
                    F.when(F.col("fitted") >= 0.001, F.col("fitted")).otherwise(0.0).alias("expected_units")))
