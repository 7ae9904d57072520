"""Erasure of deleted customers' personal data from everything that is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import dimensions as D
from starmart.operators import history as H
from starmart.operators import privacy as PR
from starmart.operators import staging as S
from starmart.session import apply_defaults, new_run_dir
from starmart.sources.sinks import TableStore
from starmart.sources.tables import TableSet


def erase_customers(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Publish log, landed pages, history and dimension without erased customers' personal data.

    Returns the cleaned customer log. History is rebuilt from it, so versions,
    their times and segments stay as they were. Running the job on its own output
    changes nothing. Earlier versions of the published tables still hold the data:
    expire them once readers have moved on.
    """
    apply_defaults(spark)
    tables = TableSet(spark, root)
    store = store or TableStore(spark, new_run_dir(spark, "erasure"))
    erased = store.publish("erased_customers", PR.erased_customers(S.stg_customers(tables.raw("customers"))))
    log = store.publish("raw_customers", PR.erase_from_log(tables.raw("customers"), erased))
    store.publish("api_pages", PR.erase_from_pages(tables["api_pages"], erased))
    history = store.publish("snap_customers", H.snap_customers(S.stg_customers(log, current=False)))
    store.publish("dim_customer", D.dim_customer(history))
    return log
