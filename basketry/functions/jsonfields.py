"""Typed access to JSON text through Spark's VARIANT type.

``try_parse_json`` parses once per row on the JVM; the helpers below then
read one field with its JSON type checked, so that ``"5"`` is not taken for
the integer ``5`` and a JSON null is told apart from an absent key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(text: Column) -> Column:
    """VARIANT of the text, or null when it is not valid JSON."""
    return F.try_parse_json(text)


def kind(v: Column) -> Column:
    """Type name of a variant: OBJECT<...>, ARRAY<...>, STRING, BIGINT, VOID (JSON null)..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (builds its full schema: use on small values)."""
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_object_text(text: Column, v: Column) -> Column:
    """True when ``text`` parsed (``v`` not null) and is a JSON object.

    Valid JSON is an object exactly when its first non-blank character is
    '{'; an anchored pattern checks that without walking the whole value.
    """
    return F.coalesce(v.isNotNull() & text.rlike(r"^\s*\{"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The raw variant of ``name``; SQL null when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def field_type(v: Column, name: str) -> Column:
    """Type name of a field: null when absent, 'VOID' when JSON null."""
    return kind(field(v, name))


def is_present(v: Column, name: str) -> Column:
    return field(v, name).isNotNull()


def is_missing(v: Column, name: str) -> Column:
    """Absent or JSON null."""
    t = field_type(v, name)
    return t.isNull() | (t == "VOID")


def is_integer_type(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES)


def is_number_type(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def get_string(v: Column, name: str) -> Column:
    """A JSON string field; null when absent, null or not a string."""
    return F.when(field_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def get_long(v: Column, name: str) -> Column:
    return F.when(is_integer_type(field_type(v, name)), F.try_variant_get(v, f"$.{name}", "bigint"))


def get_int(v: Column, name: str) -> Column:
    return F.when(is_integer_type(field_type(v, name)), F.try_variant_get(v, f"$.{name}", "int"))


def get_double(v: Column, name: str) -> Column:
    return F.when(is_number_type(field_type(v, name)), F.try_variant_get(v, f"$.{name}", "double"))


def get_boolean(v: Column, name: str) -> Column:
    return F.when(field_type(v, name) == "BOOLEAN", F.try_variant_get(v, f"$.{name}", "boolean"))


def get_id_text(v: Column, name: str) -> Column:
    """An identifier given as a JSON string, or as a JSON number written in digits."""
    t = field_type(v, name)
    return F.when((t == "STRING") | is_integer_type(t), F.try_variant_get(v, f"$.{name}", "string"))


# A whole date, then maybe a time of day and an offset: a bare time would be read as today's.
ISO_TIME = r"\A\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?\z"


def parse_iso_time(text: Column) -> Column:
    """ISO-8601 text to TIMESTAMP, null for anything else; with no offset the text is UTC (session zone UTC)."""
    return F.when(text.rlike(ISO_TIME), F.try_to_timestamp(text))


def get_timestamp(v: Column, name: str) -> Column:
    return F.when(field_type(v, name) == "STRING", parse_iso_time(get_string(v, name)))


def get_text_any(v: Column, name: str) -> Column:
    """A field as text whatever its JSON type (strings unquoted); null for absent or JSON null."""
    return F.try_variant_get(v, f"$.{name}", "string")


def get_array(v: Column, name: str) -> Column:
    """ARRAY<VARIANT> of a field, null when it is absent or not a JSON array."""
    return F.try_variant_get(v, f"$.{name}", "array<variant>")
