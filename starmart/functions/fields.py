"""Reading typed fields out of JSON payloads.

Payloads are parsed once into ``VARIANT`` and each field is extracted as text
first, then converted. Extracting as text keeps every digit of a number
(``variant_get`` keeps JSON numbers as exact decimals), turns JSON null into
SQL NULL, and makes numbers that arrive as strings (``"1999.00"``) behave the
same as real numbers.

Kinds of field:

``string``      text kept exactly as sent
``money``       ``decimal(12,2)``, rounded half away from zero
``decimal(p,s)`` any other decimal
``int``         integer; a value with a fractional part is unreadable
``bool``        JSON true/false or the text ``"true"``/``"false"``
``ts``          ISO-8601 date-time, converted to UTC using its offset
``date``        ``YYYY-MM-DD``, or the date that a date-time states
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"


ISO_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}([.]\d+)?)?\s?(Z|[+-]\d{2}(:?\d{2})?)?)?$"


def parse_payload(col: Column | str, strict: bool = True) -> Column:
    """Parse a JSON text column into a VARIANT (one parse per record).

    Malformed text fails the job, or gives NULL when not ``strict``.
    """
    parse = F.parse_json if strict else F.try_parse_json
    return parse(F.col(col) if isinstance(col, str) else col)


def json_text(variant: Column, key: str) -> Column:
    """Top-level field of a parsed payload as text; JSON null gives NULL."""
    return F.variant_get(variant, f"$.{key}", "string")


def _spark_type(kind: str) -> str:
    if kind == "money":
        return MONEY
    if kind.startswith("decimal"):
        return kind
    return {"int": "int", "bool": "boolean", "ts": "timestamp", "date": "date",
            "string": "string"}[kind]


def _try_convert(text: Column, kind: str) -> Column:
    """Conversion that yields NULL for an unreadable value."""
    if kind == "string":
        return text
    if kind == "bool":
        return (F.when(text == "true", F.lit(True))
                .when(text == "false", F.lit(False)))
    if kind == "int":
        exact = text.try_cast("decimal(38,9)")
        return F.when(exact == F.floor(exact), exact.try_cast("int"))
    if kind in ("ts", "date"):  # a cast alone also reads "12:30" and "2024"
        return F.when(text.rlike(ISO_TIME), text.try_cast(_spark_type(kind)))
    return text.try_cast(_spark_type(kind))


def is_unreadable(text: Column, kind: str) -> Column:
    """True where a present, non-null value cannot be read as ``kind``."""
    return text.isNotNull() & _try_convert(text, kind).isNull()


def convert(text: Column, kind: str, strict: bool = True, field: str = "") -> Column:
    """Convert extracted text to ``kind``.

    Strict conversion fails the job on an unreadable value; lenient
    conversion gives NULL (callers drop such records, see staging).
    """
    value = _try_convert(text, kind)
    if not strict or kind == "string":
        return value
    message = F.concat(F.lit(f"unreadable {kind} value for field '{field}': "), text)
    return F.when(is_unreadable(text, kind), F.raise_error(message).cast(_spark_type(kind))) \
        .otherwise(value)
