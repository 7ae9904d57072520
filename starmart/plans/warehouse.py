"""The warehouse build: raw extract logs to staging, history, dimensions and facts.

:class:`Warehouse` wires the operators over one :class:`TableSet`. Every
attribute is built once per instance. Staging is lazy (a view); history,
facts and the quarantine are published through a :class:`TableStore` and read
back, which both persists them and cuts the lineage for the reports and
checks that follow.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import dimensions as D
from starmart.operators import facts as FX
from starmart.operators import history as H
from starmart.operators import staging as S
from starmart.session import apply_defaults, new_run_dir
from starmart.sources.sinks import TableStore
from starmart.sources.tables import ENTITIES, TableSet

DEFAULT_AS_OF = dt.datetime(2025, 12, 26, 12, 0, 0, tzinfo=dt.timezone.utc)


class Warehouse:
    """Lazily built marts of one warehouse run.

    ``tables`` supplies the raw tables (``raw_<entity>``, ``public_holidays``,
    ...); ``store`` receives published tables (a fresh run folder under the
    session's checkpoint root by default). ``as_of`` is the run's clock, used
    wherever a time of flagging or an as-of date is needed. ``form`` says how the
    ERP names its payload fields; the marts have the same columns for each form.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, *,
                 tables: TableSet | None = None, store: TableStore | None = None,
                 as_of: dt.datetime = DEFAULT_AS_OF, calendar: D.Calendar = D.DEFAULT_CALENDAR,
                 strict: bool = True, persist: bool | set[str] = True, form: S.PayloadForm = S.CAMEL):
        apply_defaults(spark)
        self.spark = spark
        self.tables = tables or TableSet(spark, root)
        self.store = store or TableStore(spark, new_run_dir(spark, "warehouse"))
        self.as_of = as_of
        self.calendar = calendar
        self.strict = strict
        self.persist = persist
        self.form = form

    def _publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        wanted = self.persist if isinstance(self.persist, bool) else name in self.persist
        return self.store.publish(name, df, partition_by) if wanted else df

    # staging -------------------------------------------------------------
    def staged(self, entity: str, current: bool = True) -> DataFrame:
        cache = self.__dict__.setdefault("_staged", {})
        if (entity, current) not in cache:
            cache[(entity, current)] = S.stage(
                entity, self.tables.raw(entity), self.form, strict=self.strict, current=current)
        return cache[(entity, current)]

    def publish_staging(self) -> None:
        """Write the current records of every entity once, for runs in which many marts and checks read them."""
        with ThreadPoolExecutor(max_workers=4) as pool:
            published = pool.map(lambda e: self.store.publish(f"stg_{e}", self.staged(e)), ENTITIES)
            self.__dict__["_staged"].update({(e, True): rows for e, rows in zip(ENTITIES, published)})

    def stage_as_they_are(self) -> None:
        """Take the raw tables to be a lake, with one row per record, so that none has to be looked for."""
        self.__dict__["_staged"] = {(e, True): self.staged(e, current=False) for e in ENTITIES}

    @property
    def stg_customers(self): return self.staged("customers")
    @property
    def stg_products(self): return self.staged("products")
    @property
    def stg_stores(self): return self.staged("stores")
    @property
    def stg_employees(self): return self.staged("employees")
    @property
    def stg_orders(self): return self.staged("orders")
    @property
    def stg_order_items(self): return self.staged("order_items")
    @property
    def stg_payments(self): return self.staged("payments")
    @property
    def stg_inventory_movements(self): return self.staged("inventory_movements")
    @property
    def stg_payment_methods(self): return self.staged("payment_methods")

    # history -------------------------------------------------------------
    @cached_property
    def snap_customers(self) -> DataFrame:
        return self._publish("snap_customers",
                             H.snap_customers(self.staged("customers", current=False)))

    @cached_property
    def snap_products(self) -> DataFrame:
        return self._publish("snap_products",
                             H.snap_products(self.staged("products", current=False)))

    # dimensions ----------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return D.dim_date(self.spark, self.tables["public_holidays"], self.calendar)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return D.dim_customer(self.snap_customers)

    @cached_property
    def dim_product(self) -> DataFrame:
        return D.dim_product(self.snap_products)

    @cached_property
    def dim_store(self) -> DataFrame:
        return D.dim_store(self.stg_stores)

    @cached_property
    def dim_employee(self) -> DataFrame:
        return D.dim_employee(self.stg_employees)

    @cached_property
    def dim_payment_method(self) -> DataFrame:
        return D.dim_payment_method(self.stg_payment_methods)

    # facts ---------------------------------------------------------------
    @cached_property
    def fct_sales(self) -> DataFrame:
        return self._publish("fct_sales", FX.fct_sales(
            self.stg_orders, self.stg_order_items, self.dim_customer, self.dim_product,
            self.dim_store, self.dim_employee, self.calendar, discount_unit=self.form.discount_unit))

    def sales(self, *columns: str) -> DataFrame:
        """Some columns of the sales fact, built from only the logs they need."""
        return FX.fct_sales(self.stg_orders, self.stg_order_items, self.dim_customer, self.dim_product,
                            self.dim_store, self.dim_employee, self.calendar, list(columns), self.form.discount_unit)

    @cached_property
    def fct_payments(self) -> DataFrame:
        return self._publish("fct_payments", FX.fct_payments(
            self.stg_payments, self.dim_payment_method, self.stg_orders, self.dim_store,
            self.calendar))

    def payments(self, *columns: str) -> DataFrame:
        """Some columns of the payment fact, built from only the logs they need."""
        return FX.fct_payments(self.stg_payments, self.dim_payment_method, self.stg_orders, self.dim_store,
                               self.calendar, list(columns))

    @cached_property
    def flagged_payments(self) -> DataFrame:
        return self._publish("flagged_payments",
                             FX.flagged_payments(self.stg_payments, self.as_of))

    @cached_property
    def fct_inventory_daily(self) -> DataFrame:
        return self._publish("fct_inventory_daily", FX.fct_inventory_daily(
            self.stg_inventory_movements, self.dim_product, self.dim_store, self.calendar))

    @cached_property
    def fct_order_lifecycle(self) -> DataFrame:
        return self._publish("fct_order_lifecycle", FX.fct_order_lifecycle(
            self.stg_orders, self.dim_customer, self.dim_store, self.calendar))

    def lifecycle(self, *columns: str) -> DataFrame:
        """Some columns of the order lifecycle fact, built from only the logs they need."""
        return FX.fct_order_lifecycle(self.stg_orders, self.dim_customer, self.dim_store, self.calendar, list(columns))

    def materialize(self, names: list[str], parallel: int = 4) -> dict[str, DataFrame]:
        """Build (and publish, where configured) several tables at once.

        Shared history is built first; the rest are independent, so their
        Spark jobs are submitted from a few threads and run side by side,
        letting small jobs use the slots a large one leaves idle.
        """
        shared = ["snap_customers", "snap_products"]
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            list(pool.map(lambda n: getattr(self, n), shared))
            built = dict(zip(names, pool.map(lambda n: getattr(self, n), names)))
        return built

    def publish_marts(self) -> dict[str, DataFrame]:
        """Publish every mart; facts are built from the published dimensions."""
        dims = self.materialize([n for n in self.MARTS if n.startswith("dim_")])
        with ThreadPoolExecutor(max_workers=4) as pool:
            self.__dict__.update(zip(dims, pool.map(lambda n: self.store.publish(n, dims[n]), dims)))
        return self.materialize(self.MARTS)

    MARTS = ["dim_date", "dim_customer", "dim_product", "dim_store", "dim_employee",
             "dim_payment_method", "fct_sales", "fct_payments", "flagged_payments",
             "fct_inventory_daily", "fct_order_lifecycle"]
