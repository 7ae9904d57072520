"""The audit trail of payload fields and the erasure of personal data, on made-up records."""

import datetime as dt
import json

from starmart.operators import audit, privacy
from starmart.plans.privacy import erase_customers
from starmart.sources.sinks import TableStore

LOG = "id string, raw_data string, updated_at timestamp, _extracted_at timestamp"


def pulls(*payloads, key="c"):
    return [(key, p if isinstance(p, str) else json.dumps(p), None, dt.datetime(2024, 1, 1 + i)) for i, p in enumerate(payloads)]


def test_changes_compare_values_and_types(spark):
    rows = pulls({"id": "c", "n": 5, "t": "a", "updatedAt": 1, "o": {"b": 1, "a": [1, 2]}, "price": 1999.00},
                 {"n": 5.0, "id": "c", "t": "A ", "updatedAt": 2, "o": {"a": [1, 2], "b": 1}, "gone": None, "price": "1999.00"},
                 {"id": "c", "n": "5", "t": None, "o": {"a": [2], "b": 1}, "flag": True, "price": 1e3},
                 "[1]", '{"id": "c", "n": 0.50, "t": "null"}') + pulls({"id": "once"}, key="d")
    found = [tuple(r) for r in audit.field_changes({"customers": spark.createDataFrame(rows, LOG)}).collect()]
    day = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    assert all(r[0] == "customers" and r[1] == "c" for r in found) and len(found) == len({(r[2], r[3]) for r in found})
    assert {(r[2], r[3], r[5], r[6]) for r in found} == {
        (day[1], "t", "a", "A "), (day[1], "price", "1999", "1999.00"),
        (day[2], "n", "5", "5"), (day[2], "t", "A ", None), (day[2], "o", '{"a":[1,2],"b":1}', '{"a":[2],"b":1}'),
        (day[2], "flag", None, "true"), (day[2], "price", "1999.00", "1000"),
        (day[3], "id", "c", None), (day[3], "n", "5", None), (day[3], "o", '{"a":[2],"b":1}', None), (day[3], "flag", "true", None),
        (day[3], "price", "1000", None), (day[4], "id", None, "c"), (day[4], "n", None, "0.5"), (day[4], "t", None, "null")}


PERSON = {"firstName": "Ada", "email": None, "latitude": 6.5244, "segment": "vip", "spent": 1999.00, "tags": [1, {"phone": "kept"}]}


def test_erasure_reaches_log_pages_and_history(spark, tmp_path):
    erased = {**PERSON, "firstName": None, "latitude": None}
    day = "2024-01-0{}T00:00:00Z"
    log = pulls({"id": "a", **PERSON, "updatedAt": day.format(1)}, {"id": "a", **PERSON, "updatedAt": day.format(2), "isDeleted": "true"}, key="a")
    log += pulls({"id": "b", **PERSON, "updatedAt": day.format(1)}, key="b")
    data = [{"id": "a", **PERSON}, {"id": "", "customer_id": "a", **PERSON}, {"id": "b", **PERSON}, {"phone": "no key"}]
    pages = [(1, "customers", json.dumps({"data": data, "has_more": False, "next_cursor": None})), (2, "orders", json.dumps({"data": data})),
             (3, "customers", '{"error": "busy"}'), (4, "customers", "no json")]
    root = str(tmp_path)
    spark.createDataFrame(log, LOG).write.parquet(f"{root}/raw_customers.parquet")
    spark.createDataFrame([(*p, 1, dt.datetime(2024, 1, 9)) for p in pages],
                          "page_id long, entity string, body string, page_no int, fetched_at timestamp").write.parquet(f"{root}/api_pages.parquet")
    store = TableStore(spark, f"{root}/out")
    found = {(r.id, r._extracted_at.day): json.loads(r.raw_data) for r in erase_customers(spark, root, store).collect()}
    assert found == {("a", 1): {"id": "a", **erased, "updatedAt": day.format(1)},
                     ("a", 2): {"id": "a", **erased, "updatedAt": day.format(2), "isDeleted": "true"},
                     ("b", 1): {"id": "b", **PERSON, "updatedAt": day.format(1)}}
    bodies = {r.page_id: r.body for r in store.read("api_pages").collect()}
    assert json.loads(bodies[1]) == {"data": [{"id": "a", **erased}, {"id": "", "customer_id": "a", **erased}, *data[2:]],
                                     "has_more": False, "next_cursor": None}
    assert [bodies[i] for i in (2, 3, 4)] == [p[2] for p in pages[1:]]
    history = store.read("dim_customer").where("customer_id = 'a'").orderBy("valid_from").collect()
    assert [(r.first_name, r.segment, r.is_deleted, r.is_current) for r in history] == [(None, "vip", False, False), (None, "vip", True, True)]
    again = privacy.erase_from_log(store.read("raw_customers"), store.read("erased_customers"))
    assert {(r.id, r._extracted_at.day): json.loads(r.raw_data) for r in again.collect()} == found
