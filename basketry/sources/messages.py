"""Decoding of the purchase topic.

A message is UTF-8 JSON.  Create events carry the purchase fields; delete
markers are ``{"id": ..., "deleted": true}``; anything that is not one JSON
object is malformed.  Decoding is the same for a batch read of the topic and
for a stream, so both paths share these functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import jsonfields as J
from basketry.sources.spread import spread_for_cpu

PURCHASE_FIELDS = ["customer_id", "product_id", "seller_id", "quantity", "price_at_time",
                   "purchased_at"]


# JSON kind of each purchase field, for typed access.
_FIELD_KINDS = {"customer_id": "long", "product_id": "id", "seller_id": "long",
                "quantity": "int", "price_at_time": "double", "purchased_at": "timestamp"}


def _typed(f: Column, t: Column, kind: str) -> Column:
    """Value of a field variant ``f`` whose type name is ``t``, null on a wrong JSON type."""
    if kind == "long":
        return F.when(J.is_integer_type(t), F.try_variant_get(f, "$", "bigint"))
    if kind == "int":
        return F.when(J.is_integer_type(t), F.try_variant_get(f, "$", "int"))
    if kind == "double":
        return F.when(J.is_number_type(t), F.try_variant_get(f, "$", "double"))
    if kind == "id":
        return F.when((t == "STRING") | J.is_integer_type(t), F.try_variant_get(f, "$", "string"))
    return F.when(t == "STRING", J.parse_iso_time(F.try_variant_get(f, "$", "string")))


def decode_purchases(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per message: ``kind`` and the six typed purchase fields.

    Fields that are absent, JSON null or of the wrong JSON type are null; for
    delete markers and malformed messages all six are null.  Extra columns
    named in ``keep`` (for example ``msg_ts``) are carried along.  Each step
    is its own projection so every field is extracted and typed once.
    """
    keep = keep or []
    text = F.col("value").cast("string")
    if not messages.isStreaming:
        messages = spread_for_cpu(messages)
    # The parser ignores what follows a value.  Inside an array that ends with the text's own
    # hash, anything after the object breaks the array or moves the hash from its second place.
    mark = F.xxhash64("_text")
    closed = F.concat(F.lit("["), F.col("_text"), F.lit(","), mark.cast("string"), F.lit("]"))
    parsed = (messages.select("msg_offset", *keep, text.alias("_text"))
              .select("msg_offset", *keep, "_text", F.when(F.is_valid_utf8("_text"), J.parse(closed)).alias("_all"))
              .select("msg_offset", *keep, "_text",
                      F.when(F.try_variant_get("_all", "$[1]", "bigint") == mark,
                             F.try_variant_get("_all", "$[0]", "variant")).alias("_v")))
    fields = parsed.select(
        "msg_offset", *keep,
        J.is_object_text(F.col("_text"), F.col("_v")).alias("_obj"),
        F.try_variant_get("_v", "$.deleted", "variant").alias("_deleted"),
        *[F.try_variant_get("_v", f"$.{n}", "variant").alias(f"_f_{n}") for n in _FIELD_KINDS])
    typed = fields.select(
        "msg_offset", *keep,
        (F.when(~F.col("_obj"), F.lit("malformed"))
          .when(F.coalesce((J.kind(F.col("_deleted")) == "BOOLEAN")
                           & F.try_variant_get("_deleted", "$", "boolean"), F.lit(False)),
                F.lit("delete"))
          .otherwise(F.lit("purchase"))).alias("kind"),
        *[F.col(f"_f_{n}") for n in _FIELD_KINDS],
        *[J.kind(F.col(f"_f_{n}")).alias(f"_t_{n}") for n in _FIELD_KINDS])
    purchase = F.col("kind") == "purchase"
    return typed.select(
        "msg_offset", "kind",
        *[F.when(purchase, _typed(F.col(f"_f_{n}"), F.col(f"_t_{n}"), k)).alias(n)
          for n, k in _FIELD_KINDS.items()],
        *keep)


def keep_rows(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows where ``condition`` holds, without a Filter node.

    A filter on a decoded column is pushed below the decoding projection and
    parses every message a second time; a zero-or-one ``inline`` keeps the
    wanted rows while the JSON is parsed once.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def only_kind(decoded: DataFrame, kind: str, columns: list[str]) -> DataFrame:
    """Decoded rows of one ``kind``."""
    return keep_rows(decoded, F.col("kind") == kind, columns)


def purchase_events(messages: DataFrame) -> DataFrame:
    """Purchases only, with the broker time standing in for a missing event time.

    Keeps ``msg_ts`` and adds ``filled``, true when the broker time was used.
    """
    decoded = decode_purchases(messages, keep=["msg_ts"])
    purchases = only_kind(decoded, "purchase", ["msg_offset", *PURCHASE_FIELDS, "msg_ts"])
    return (purchases.withColumn("filled", F.col("purchased_at").isNull())
                     .withColumn("purchased_at", F.coalesce("purchased_at", "msg_ts")))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Delete markers and malformed messages, kept aside with their raw bytes."""
    decoded = decode_purchases(messages, keep=["msg_partition", "msg_ts", "value"])
    return keep_rows(decoded, F.col("kind") != "purchase",
                     ["msg_offset", "msg_partition", "msg_ts", "kind", "value"])
