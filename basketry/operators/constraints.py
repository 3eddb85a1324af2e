"""Split rows on a target table's constraints instead of failing a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry import schemas

# Target constraints on purchases, checked in this order; the first failure is the reason.
PURCHASE_CONSTRAINTS = [
    ("null_customer_id", F.col("customer_id").isNotNull()),
    ("null_product_id", F.col("product_id").isNotNull()),
    ("null_purchased_at", F.col("purchased_at").isNotNull()),
    ("bad_quantity", F.col("quantity").isNotNull() & (F.col("quantity") > 0)),
    ("bad_price", F.col("price_at_time").isNotNull() & (F.col("price_at_time") >= 0)),
]


def split_on_constraints(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows passing every constraint, rejected rows with ``reason``).

    Every row lands in exactly one of the two outputs.
    """
    reason = F.lit(None).cast("string")
    for name, ok in reversed(PURCHASE_CONSTRAINTS):
        reason = F.when(~ok, F.lit(name)).otherwise(reason)
    judged = purchases.select(*schemas.PURCHASE_COLUMNS).withColumn("reason", reason)
    good = judged.where(F.col("reason").isNull()).drop("reason")
    rejects = judged.where(F.col("reason").isNotNull())
    return good, rejects
