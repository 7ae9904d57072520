"""Audit trail of the lake: which field of which record changed, and how."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.lake import LAKE_COLUMNS
from starmart.sources.tables import ENTITY_KEYS


def payload_map(payload: Column | str) -> Column:
    """Top-level fields of a JSON object, each value with its JSON type; NULL for anything else."""
    return F.from_json(payload, "map<string,variant>")


def comparable_json(value: Column) -> Column:
    """A JSON value as text that is equal exactly when type and value are.

    Objects come with sorted keys, and numbers as plain decimals without trailing
    zeros; JSON null gives NULL.
    """
    text = F.to_json(value)
    is_number = text.rlike("^-?[0-9]")
    plain = F.coalesce(text.try_cast("decimal(38,12)").cast("string"), text)
    plain = F.when(text.contains("E"), plain).otherwise(text)
    trimmed = F.when(plain.contains("."), F.regexp_replace(plain, r"[.]?0+$", "")).otherwise(plain)
    return F.when(text != "null", F.when(is_number, trimmed).otherwise(text))


def field_changes(logs: dict[str, DataFrame], ignored: tuple[str, ...] = ("updatedAt",)) -> DataFrame:
    """One row per top-level field whose value differs from the record's pull before.

    ``logs`` holds the extract log of each entity. A record's first row gives
    nothing, and a missing field is the same as null. Payloads are compared as text
    first: only rows that differ are parsed, and all entities share one shuffle.
    """
    rows = reduce(DataFrame.unionByName, [
        log.select(F.lit(entity).alias("entity"), F.col(ENTITY_KEYS[entity]).alias("record_key"), *LAKE_COLUMNS)
        for entity, log in logs.items()])
    pulls = Window.partitionBy(F.xxhash64("entity", "record_key"), "entity", "record_key").orderBy("_extracted_at")
    changed = rows.withColumn("_before", F.lag("raw_data").over(pulls)).where(F.col("raw_data") != F.col("_before"))
    fields = F.create_map().cast("map<string,variant>")
    both = changed.select("entity", "record_key", "_extracted_at", "updated_at",
                          F.coalesce(payload_map("_before"), fields).alias("_old"),
                          F.coalesce(payload_map("raw_data"), fields).alias("_new"))
    each = (both.withColumn("field", F.explode(F.array_union(F.map_keys("_old"), F.map_keys("_new"))))
            .where(~F.col("field").isin(*ignored))
            .withColumns({"_old": F.try_element_at("_old", F.col("field")), "_new": F.try_element_at("_new", F.col("field"))})
            .withColumns({"_was": comparable_json(F.col("_old")), "_is": comparable_json(F.col("_new"))})
            .where(~F.col("_was").eqNullSafe(F.col("_is"))))

    def shown(value: str, text: str) -> Column:
        return F.when(F.col(text).startswith('"'), F.try_variant_get(value, "$", "string")).otherwise(F.col(text))

    return each.select("entity", "record_key", "_extracted_at", "field", "updated_at",
                       shown("_old", "_was").alias("old_value"), shown("_new", "_is").alias("new_value"))
