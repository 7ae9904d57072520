"""Staging: type and rename raw JSON records of the nine entities.

Each entity has a field list of ``(column, json_key, kind, default)``. The
payload is parsed once to VARIANT and every field extracted as text then
converted (see :mod:`starmart.functions.fields`). Missing keys and JSON null
give NULL (or the field's default); extra keys are ignored; text is kept
exactly. ``_extracted_at`` is carried from the envelope.

Two payload styles are supported: camelCase payloads keyed by ``id``
(``CAMEL_FIELDS``, the default) and snake_case payloads keyed by the entity's
own key (``SNAKE_FIELDS``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.fields import convert, is_unreadable, json_text, parse_payload
from starmart.sources.lake import latest_per_key
from starmart.sources.tables import ENTITY_KEYS


@dataclass(frozen=True)
class Field:
    column: str
    key: str
    kind: str = "string"
    default: object = None


def _f(column, key=None, kind="string", default=None):
    return Field(column, key or column, kind, default)


# camelCase payloads: (column, JSON key, kind, default when missing or null).
CAMEL_FIELDS: dict[str, list[Field]] = {
    "customers": [
        _f("customer_id", "id"), _f("first_name", "firstName"), _f("last_name", "lastName"),
        _f("email"), _f("phone"), _f("segment"), _f("tier"), _f("address"), _f("city"),
        _f("state"), _f("is_deleted", "isDeleted", "bool", False),
        _f("effective_from", "effectiveFrom", "ts"), _f("registered_at", "registeredAt", "ts"),
        _f("created_at", "createdAt", "ts"), _f("updated_at", "updatedAt", "ts"),
    ],
    "products": [
        _f("product_id", "id"), _f("sku"), _f("product_name", "name"), _f("category"),
        _f("sub_category", "subCategory"), _f("brand"), _f("supplier"),
        _f("cost_price", "costPrice", "money"), _f("selling_price", "sellingPrice", "money"),
        _f("is_deleted", "isDeleted", "bool", False),
        _f("effective_from", "effectiveFrom", "ts"),
        _f("created_at", "createdAt", "ts"), _f("updated_at", "updatedAt", "ts"),
    ],
    "stores": [
        _f("store_id", "id"), _f("store_name", "name"), _f("city"), _f("state"),
        _f("address"), _f("phone"), _f("manager_name", "managerName"),
        _f("opened_date", "openedDate", "date"),
        _f("created_at", "createdAt", "ts"), _f("updated_at", "updatedAt", "ts"),
    ],
    "employees": [
        _f("employee_id", "id"), _f("store_id", "storeId"), _f("first_name", "firstName"),
        _f("last_name", "lastName"), _f("email"), _f("role"),
        _f("hired_date", "hiredDate", "date"), _f("is_deleted", "isDeleted", "bool", False),
        _f("created_at", "createdAt", "ts"), _f("updated_at", "updatedAt", "ts"),
    ],
    "orders": [
        _f("order_id", "id"), _f("customer_id", "customerId"), _f("store_id", "storeId"),
        _f("employee_id", "employeeId"), _f("status"), _f("discount_code", "discountCode"),
        _f("discount_amount", "discountAmount", "money"),
        _f("total_amount", "totalAmount", "money"),
        _f("ordered_at", "orderedAt", "ts"), _f("paid_at", "paidAt", "ts"),
        _f("shipped_at", "shippedAt", "ts"), _f("delivered_at", "deliveredAt", "ts"),
        _f("cancelled_at", "cancelledAt", "ts"),
        _f("created_at", "createdAt", "ts"), _f("updated_at", "updatedAt", "ts"),
    ],
    "order_items": [
        _f("order_item_id", "id"), _f("order_id", "orderId"), _f("product_id", "productId"),
        _f("quantity", "quantity", "int"), _f("unit_price", "unitPrice", "money"),
        _f("discount_pct", "discountPct", "decimal(10,4)", 0),
        _f("line_total", "lineTotal", "money"),
        _f("created_at", "createdAt", "ts"), _f("updated_at", "updatedAt", "ts"),
    ],
    "payments": [
        _f("payment_id", "id"), _f("order_id", "orderId"), _f("customer_id", "customerId"),
        _f("payment_method_id", "paymentMethodId"), _f("amount_paid", "amountPaid", "money"),
        _f("currency"), _f("payment_status", "status"), _f("payment_type", "paymentType"),
        _f("reference"), _f("paid_at", "paidAt", "ts"),
        _f("created_at", "createdAt", "ts"), _f("updated_at", "updatedAt", "ts"),
    ],
    "inventory_movements": [
        _f("movement_id", "id"), _f("product_id", "productId"), _f("store_id", "storeId"),
        _f("movement_type", "movementType"), _f("quantity", "quantity", "int"),
        _f("reference_id", "referenceId"), _f("reference_type", "referenceType"),
        _f("notes"), _f("moved_at", "movedAt", "ts"),
        _f("created_at", "createdAt", "ts"), _f("updated_at", "updatedAt", "ts"),
    ],
    "payment_methods": [
        _f("payment_method_id", "id"), _f("method_name", "name"), _f("provider"),
        _f("is_digital", "isDigital", "bool", False),
        _f("created_at", "createdAt", "ts"), _f("updated_at", "updatedAt", "ts"),
    ],
}

# snake_case payloads: the JSON key equals the column and nothing has a default.
SNAKE_FIELDS: dict[str, list[Field]] = {
    "customers": [_f(c, kind=k) for c, k in [
        ("customer_id", "string"), ("first_name", "string"), ("last_name", "string"),
        ("email", "string"), ("phone", "string"), ("address", "string"), ("city", "string"),
        ("segment", "string"), ("is_deleted", "bool"), ("effective_from", "ts"),
        ("created_at", "ts"), ("updated_at", "ts")]],
    "products": [_f(c, kind=k) for c, k in [
        ("product_id", "string"), ("product_name", "string"), ("sku", "string"),
        ("category", "string"), ("unit_price", "money"), ("cost_price", "money"),
        ("supplier", "string"), ("is_deleted", "bool"), ("effective_from", "ts"),
        ("created_at", "ts"), ("updated_at", "ts")]],
    "stores": [_f(c, kind=k) for c, k in [
        ("store_id", "string"), ("store_name", "string"), ("city", "string"),
        ("region", "string"), ("address", "string"), ("manager_id", "string"),
        ("opened_date", "date"), ("updated_at", "ts")]],
    "employees": [_f(c, kind=k) for c, k in [
        ("employee_id", "string"), ("first_name", "string"), ("last_name", "string"),
        ("email", "string"), ("role", "string"), ("store_id", "string"),
        ("hire_date", "date"), ("is_deleted", "bool"), ("updated_at", "ts")]],
    "orders": [_f(c, kind=k) for c, k in [
        ("order_id", "string"), ("customer_id", "string"), ("store_id", "string"),
        ("employee_id", "string"), ("order_date", "ts"), ("status", "string"),
        ("total_amount", "money"), ("discount_amount", "money"), ("is_deleted", "bool"),
        ("pending_at", "ts"), ("paid_at", "ts"), ("shipped_at", "ts"),
        ("delivered_at", "ts"), ("updated_at", "ts")]],
    "order_items": [_f(c, kind=k) for c, k in [
        ("order_item_id", "string"), ("order_id", "string"), ("product_id", "string"),
        ("quantity", "int"), ("unit_price", "money"), ("discount_pct", "decimal(5,4)"),
        ("line_total", "money"), ("updated_at", "ts")]],
    "payments": [_f(c, kind=k) for c, k in [
        ("payment_id", "string"), ("order_id", "string"), ("payment_method_id", "string"),
        ("amount_paid", "money"), ("payment_date", "ts"), ("status", "string"),
        ("notes", "string"), ("updated_at", "ts")]],
    "inventory_movements": [_f(c, kind=k) for c, k in [
        ("movement_id", "string"), ("product_id", "string"), ("store_id", "string"),
        ("movement_type", "string"), ("quantity", "int"), ("movement_date", "date"),
        ("reference_id", "string"), ("updated_at", "ts")]],
    "payment_methods": [_f(c, kind=k) for c, k in [
        ("payment_method_id", "string"), ("method_name", "string"), ("provider", "string"),
        ("is_digital", "bool"), ("updated_at", "ts")]],
}
# The snake_case payment status is exposed under the staged column name.
SNAKE_FIELDS["payments"][5] = Field("payment_status", "status", "string", None)


@dataclass(frozen=True)
class PayloadForm:
    """How an ERP names and measures its fields.

    ``names`` maps staged columns to those of camelCase payloads, which all
    later steps read. ``discount_unit`` is the discount that means the whole price.
    """

    fields: dict[str, list[Field]]
    names: dict[str, dict[str, str]]
    discount_unit: int


CAMEL = PayloadForm(CAMEL_FIELDS, {}, 100)
SNAKE = PayloadForm(SNAKE_FIELDS, {
    "products": {"unit_price": "selling_price"}, "employees": {"hire_date": "hired_date"},
    "orders": {"order_date": "ordered_at"}, "payments": {"payment_date": "paid_at"},
    "inventory_movements": {"movement_date": "moved_at"}}, 1)

PAYMENT_FLAGS = ("valid", "zero_amount", "unexplained_negative")


def stage_json(raw: DataFrame, fields: list[Field], strict: bool = True,
               payload: str = "raw_data") -> DataFrame:
    """Extract, convert, rename and default the fields of JSON records.

    ``strict`` fails the job on a value that cannot be read as its kind;
    otherwise records holding such a value, or no JSON, are left out (they are listed by
    :func:`starmart.operators.quality.quarantine_unparsable`).
    """
    v = F.col("_v")
    parsed = raw.select(parse_payload(payload, strict).alias("_v"), "_extracted_at")
    if not strict:
        parsed = parsed.where("_v is not null")
    texts = {f.column: json_text(v, f.key) for f in fields}
    cols = []
    for f in fields:
        value = convert(texts[f.column], f.kind, strict=strict, field=f.key)
        if f.default is not None:
            value = F.coalesce(value, F.lit(f.default).cast(_kind_type(f.kind)))
        cols.append(value.alias(f.column))
    staged = parsed.select(*cols, F.col("_extracted_at"), *([] if strict else [
        _any_unreadable(texts, fields).alias("_unreadable")]))
    if not strict:
        staged = staged.where(~F.col("_unreadable")).drop("_unreadable")
    return staged


def _kind_type(kind: str) -> str:
    if kind == "money":
        return "decimal(12,2)"
    if kind.startswith("decimal"):
        return kind
    return {"int": "int", "bool": "boolean", "ts": "timestamp", "date": "date"}.get(kind, "string")


def _any_unreadable(texts: dict, fields: list[Field]) -> Column:
    checks = [is_unreadable(texts[f.column], f.kind) for f in fields if f.kind != "string"]
    out = F.lit(False)
    for c in checks:
        out = out | c
    return out


def classify_payments(df: DataFrame, amount: str = "amount_paid",
                      status: str = "payment_status") -> DataFrame:
    """Add ``payment_flag``: zero_amount, unexplained_negative or valid.

    Zero amount first; then a negative amount whose status is present and
    not exactly ``refund``. NULL amounts, negative amounts with NULL status
    and negative refunds are valid. Every row gets exactly one flag.
    """
    a, s = F.col(amount), F.col(status)
    flag = (F.when(a == 0, F.lit("zero_amount"))
            .when((a < 0) & s.isNotNull() & (s != "refund"), F.lit("unexplained_negative"))
            .otherwise(F.lit("valid")))
    return df.withColumn("payment_flag", flag)


def _stage_entity(entity: str, raw_log: DataFrame, strict: bool, current: bool,
                  fields: dict[str, list[Field]]) -> DataFrame:
    key = ENTITY_KEYS[entity]
    if current:
        # Only the payload and arrival time are read; the envelope's updated_at
        # is not needed because staging reads updatedAt from the payload.
        source = latest_per_key(raw_log.select(key, "raw_data", "_extracted_at"), key, "_extracted_at")
    else:
        source = raw_log
    return stage_json(source, fields[entity], strict=strict)


def stg_customers(raw: DataFrame, strict: bool = True, current: bool = True,
                  fields=CAMEL_FIELDS) -> DataFrame:
    """Customers: identity, contact, segment, tier, location, soft delete."""
    return _stage_entity("customers", raw, strict, current, fields)


def stg_products(raw: DataFrame, strict: bool = True, current: bool = True,
                 fields=CAMEL_FIELDS) -> DataFrame:
    """Products: SKU, category, brand, supplier, cost and price, soft delete."""
    return _stage_entity("products", raw, strict, current, fields)


def stg_stores(raw: DataFrame, strict: bool = True, current: bool = True,
               fields=CAMEL_FIELDS) -> DataFrame:
    """Stores: name, location, phone, manager, opening date."""
    return _stage_entity("stores", raw, strict, current, fields)


def stg_employees(raw: DataFrame, strict: bool = True, current: bool = True,
                  fields=CAMEL_FIELDS) -> DataFrame:
    """Employees: store, name, email, role, hire date, soft delete."""
    return _stage_entity("employees", raw, strict, current, fields)


def stg_orders(raw: DataFrame, strict: bool = True, current: bool = True,
               fields=CAMEL_FIELDS) -> DataFrame:
    """Orders: parties, amounts, status, milestones and ``is_deleted``.

    For camelCase payloads an order is deleted (cancelled) exactly when
    ``cancelledAt`` is set; the status text is not consulted.
    """
    staged = _stage_entity("orders", raw, strict, current, fields)
    if "cancelled_at" in staged.columns:
        staged = staged.withColumn("is_deleted", F.col("cancelled_at").isNotNull())
        cols = [c for c in staged.columns if c not in ("is_deleted", "_extracted_at")]
        staged = staged.select(*cols, "is_deleted", "_extracted_at")
    return staged


def stg_order_items(raw: DataFrame, strict: bool = True, current: bool = True,
                    fields=CAMEL_FIELDS) -> DataFrame:
    """Order lines: order, product, quantity, price, discount percent, total."""
    return _stage_entity("order_items", raw, strict, current, fields)


def stg_payments(raw: DataFrame, strict: bool = True, current: bool = True,
                 fields=CAMEL_FIELDS) -> DataFrame:
    """Payments with their ``payment_flag`` classification."""
    staged = classify_payments(_stage_entity("payments", raw, strict, current, fields))
    cols = [c for c in staged.columns if c not in ("payment_flag", "_extracted_at")]
    return staged.select(*cols, "payment_flag", "_extracted_at")


def stg_inventory_movements(raw: DataFrame, strict: bool = True, current: bool = True,
                            fields=CAMEL_FIELDS) -> DataFrame:
    """Stock movements: product, store, raw movement type, quantity, time."""
    return _stage_entity("inventory_movements", raw, strict, current, fields)


def stg_payment_methods(raw: DataFrame, strict: bool = True, current: bool = True,
                        fields=CAMEL_FIELDS) -> DataFrame:
    """Payment methods: name, provider, digital flag."""
    return _stage_entity("payment_methods", raw, strict, current, fields)


def active_orders(orders: DataFrame) -> DataFrame:
    """Orders that are not deleted (cancelled); status is not consulted."""
    return orders.where(~F.col("is_deleted"))


def in_common_columns(entity: str, staged: DataFrame, form: PayloadForm) -> DataFrame:
    """Staged records with the columns of camelCase payloads, null where ``form`` has no such field.

    Flags that are missing count as false, as they do there.
    """
    named = staged.withColumnsRenamed(form.names.get(entity, {}))
    columns = []
    for field in CAMEL_FIELDS[entity]:
        value = F.col(field.column) if field.column in named.columns else F.lit(None)
        value = value.cast(_kind_type(field.kind))
        columns.append((F.coalesce(value, F.lit(field.default)) if field.kind == "bool" else value).alias(field.column))
    known = {f.column for f in CAMEL_FIELDS[entity]}
    added = [c for c in ("is_deleted", "payment_flag", "_extracted_at") if c in named.columns and c not in known]
    return named.select(*columns, *added)


def stage(entity: str, raw: DataFrame, form: PayloadForm = CAMEL, strict: bool = True, current: bool = True) -> DataFrame:
    """Staged records of an entity in one set of columns, whichever form its payloads have."""
    staged = STAGERS[entity](raw, strict=strict, current=current, fields=form.fields)
    return staged if form is CAMEL else in_common_columns(entity, staged, form)


STAGERS = {
    "customers": stg_customers, "products": stg_products, "stores": stg_stores,
    "employees": stg_employees, "orders": stg_orders, "order_items": stg_order_items,
    "payments": stg_payments, "inventory_movements": stg_inventory_movements,
    "payment_methods": stg_payment_methods,
}
