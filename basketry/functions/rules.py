"""The service's record rules, written as Spark column expressions.

A record is a VARIANT holding one JSON object.  ``record_errors`` lists every
rule it breaks as short codes, in a fixed order:

* ``missing:F`` for a required field absent or JSON null,
* ``type:F`` for a present field of the wrong JSON type,
* ``quantity_not_positive``, ``price_not_positive``, ``stock_negative``,
* ``email_format``,
* ``length:F`` for text longer than the column allows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.functions import jsonfields as J

# Valid e-mail: exactly one '@', no white space, a non-empty local part and a
# dot with text on both sides somewhere in the domain.
# White space is any Unicode white space, a trailing line break included.
EMAIL_PATTERN = r"(?U)\A[^@\s]+@[^@\s]+\.[^@\s]+\z"

# Longest text each customer column accepts.
CUSTOMER_LENGTHS = {"first_name": 100, "last_name": 100, "email": 255, "phone": 20}


@dataclass(frozen=True)
class FieldSpec:
    name: str
    kind: str          # 'string', 'integer', 'number' or 'timestamp'
    required: bool


# Fields of each record kind, in the order errors are reported.
ENTITY_FIELDS = {
    "purchases": [
        FieldSpec("product_id", "string", True),
        FieldSpec("customer_id", "integer", True),
        FieldSpec("seller_id", "integer", True),
        FieldSpec("quantity", "integer", True),
        FieldSpec("price_at_time", "number", False),
        FieldSpec("purchased_at", "timestamp", False),
    ],
    "customers": [
        FieldSpec("first_name", "string", True),
        FieldSpec("last_name", "string", True),
        FieldSpec("email", "string", True),
        FieldSpec("phone", "string", False),
    ],
    "products": [
        FieldSpec("name", "string", True),
        FieldSpec("description", "string", True),
        FieldSpec("category", "string", True),
        FieldSpec("price", "number", True),
        FieldSpec("stock", "integer", True),
        FieldSpec("image", "string", False),
    ],
    "sellers": [
        FieldSpec("name", "string", True),
        FieldSpec("email", "string", True),
        FieldSpec("phone", "string", True),
        FieldSpec("address", "string", True),
    ],
}

# Change-log entity names map onto the bulk record kinds.
SINGULAR = {"purchase": "purchases", "customer": "customers", "product": "products",
            "seller": "sellers"}


def email_ok(email: Column) -> Column:
    return email.rlike(EMAIL_PATTERN)


def _type_ok(v: Column, spec: FieldSpec) -> Column:
    t = J.field_type(v, spec.name)
    if spec.kind == "integer":
        return J.is_integer_type(t)
    if spec.kind == "number":
        return J.is_number_type(t)
    if spec.kind == "timestamp":
        return (t == "STRING") & J.parse_iso_time(J.get_string(v, spec.name)).isNotNull()
    return t == "STRING"


def _present(v: Column, name: str) -> Column:
    t = J.field_type(v, name)
    return t.isNotNull() & (t != "VOID")


def record_errors(v: Column, entity: str, *, require: bool = True) -> Column:
    """ARRAY<STRING> of rule codes broken by the record ``v`` (empty when valid).

    ``require=False`` checks a patch: absent or null fields are allowed and
    only the values that are sent must be well-formed.
    """
    specs = ENTITY_FIELDS[entity]
    checks: list[Column] = []
    if require:
        for s in specs:
            if s.required:
                checks.append(F.when(J.is_missing(v, s.name), F.lit(f"missing:{s.name}")))
    typed = {s.name: _present(v, s.name) & _type_ok(v, s) for s in specs}
    for s in specs:
        checks.append(F.when(_present(v, s.name) & ~_type_ok(v, s), F.lit(f"type:{s.name}")))
    names = {s.name for s in specs}
    if "quantity" in names:
        checks.append(F.when(typed["quantity"] & (J.get_long(v, "quantity") <= 0),
                             F.lit("quantity_not_positive")))
    if entity == "products":
        checks.append(F.when(typed["price"] & (J.get_double(v, "price") <= 0),
                             F.lit("price_not_positive")))
        checks.append(F.when(typed["stock"] & (J.get_long(v, "stock") < 0),
                             F.lit("stock_negative")))
    if "email" in names:
        checks.append(F.when(typed["email"] & ~email_ok(J.get_string(v, "email")),
                             F.lit("email_format")))
    if entity == "customers":
        for name, limit in CUSTOMER_LENGTHS.items():
            checks.append(F.when(typed[name] & (F.length(J.get_string(v, name)) > limit),
                                 F.lit(f"length:{name}")))
    return F.array_compact(F.array(*checks))
