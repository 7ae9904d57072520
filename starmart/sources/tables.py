"""Named raw tables under one root folder (one Parquet dataset per table)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# The nine ERP entities and the record-key column of their extract logs.
ENTITY_KEYS = {
    "customers": "id",
    "products": "product_id",
    "stores": "store_id",
    "employees": "employee_id",
    "orders": "order_id",
    "order_items": "order_item_id",
    "payments": "payment_id",
    "inventory_movements": "movement_id",
    "payment_methods": "payment_method_id",
}

ENTITIES = list(ENTITY_KEYS)


def raw_table_name(entity: str) -> str:
    return f"raw_{entity}"


def read_source(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
                schema=None, **options) -> DataFrame:
    """Scan one named table stored as ``<root>/<name>.<fmt>``.

    Parquet is the default; JSON and CSV sources take an explicit schema so
    nothing is inferred from the data.
    """
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    elif fmt != "parquet":
        raise ValueError(f"a schema is required to read {fmt} sources")
    return reader.format(fmt).load(f"{root.rstrip('/')}/{name}.{fmt}")


class TableSet:
    """Lazy access to the tables of one root folder.

    ``tables.raw("orders")`` is the extract log of an entity; other tables are
    reached with ``tables["api_pages"]``. Overrides replace a table by a
    DataFrame (for example a lake state rebuilt from newly landed pages).
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict | None = None):
        self.spark = spark
        self.root = root
        self._overrides = dict(overrides or {})
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.root, name)
        return self._cache[name]

    def raw(self, entity: str) -> DataFrame:
        return self[raw_table_name(entity)]

    def with_overrides(self, overrides: dict) -> "TableSet":
        merged = dict(self._overrides)
        merged.update(overrides)
        return TableSet(self.spark, self.root, merged)

    @cached_property
    def names(self) -> list[str]:
        """Table names present under the root (used for pattern unions)."""
        jvm = self.spark._jvm
        hconf = self.spark._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(hconf)
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.endswith(".parquet"):
                out.append(name[: -len(".parquet")])
        return sorted(out + [n for n in self._overrides if n not in out])
