"""Erasing the personal data of deleted customers, without touching what reports count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.audit import payload_map

# Payload fields that identify a person; segments, tiers and times stay.
PERSONAL_FIELDS = ("firstName", "lastName", "email", "phone", "address", "latitude", "longitude")


def without_personal_data(fields: Column) -> Column:
    """A map of JSON values with the personal ones set to JSON null; absent fields stay absent."""
    return F.transform_values(fields, lambda k, v: F.when(~k.isin(*PERSONAL_FIELDS), v).otherwise(F.parse_json(F.lit("null"))))


def customer_of(record: Column) -> Column:
    """The customer a landed record describes; some records name the id ``customer_id``."""
    return F.coalesce(*[F.nullif(F.try_variant_get(record, f"$.{name}", "string"), F.lit("")) for name in ("id", "customer_id")])


def erased_customers(staged: DataFrame) -> DataFrame:
    """Ids of the customers who are marked as deleted."""
    return staged.where("is_deleted").select(F.col("customer_id").alias("_erased")).distinct()


def erase_from_log(log: DataFrame, erased: DataFrame) -> DataFrame:
    """The customer log with every row of an erased customer cleaned, older versions included."""
    cleaned = F.to_json(without_personal_data(payload_map("raw_data")))
    return (log.join(erased, log["id"] == erased["_erased"], "left")
            .withColumn("raw_data", F.when(F.col("_erased").isNotNull(), F.coalesce(cleaned, "raw_data")).otherwise(F.col("raw_data")))
            .select(*log.columns))


def erase_from_pages(pages: DataFrame, erased: DataFrame) -> DataFrame:
    """Landed pages with the records of erased customers cleaned in the same way.

    Only customer pages that hold such a record are rewritten. The ids met on a
    page travel back to it, at most as many as it has records.
    """
    body = F.try_parse_json("body")
    records = F.try_variant_get(body, "$.data", "array<variant>")
    met = (pages.where(F.col("entity") == "customers").select("page_id", F.explode(records).alias("r"))
           .select("page_id", customer_of(F.col("r")).alias("_erased"))
           .join(erased, "_erased").groupBy("page_id").agg(F.collect_set("_erased").alias("_met")))

    def clean(record: Column) -> Column:
        hit = F.array_contains("_met", customer_of(record))
        return F.when(hit, F.parse_json(F.to_json(without_personal_data(payload_map(F.to_json(record)))))).otherwise(record)

    rewritten = F.to_json(F.transform_values(payload_map("body"), lambda k, v: F.when(
        k == "data", F.parse_json(F.to_json(F.transform(records, clean)))).otherwise(v)))
    return (pages.join(met, "page_id", "left")
            .withColumn("body", F.when(F.col("_met").isNotNull(), rewritten).otherwise(F.col("body")))
            .select(*pages.columns))
