"""Customer segments: monthly cohorts, and scores against all other customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.functions.timeparts import utc_month
from basketry.operators.numbering import with_serial


def customer_cohorts(purchases: DataFrame) -> DataFrame:
    """Customers and purchases per month of first purchase and month of purchase.

    Purchases are counted per customer and month first, so the windows see
    one row per active month of a customer, and one per pair of months.
    """
    active = (purchases.groupBy("customer_id", utc_month(F.col("purchased_at")).alias("purchase_month"))
              .agg(F.count(F.lit(1)).alias("_n")))
    first = F.min("purchase_month").over(Window.partitionBy("customer_id"))
    months = (active.withColumn("cohort_month", first).groupBy("cohort_month", "purchase_month")
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("_n").alias("purchases")))
    size = F.max(F.when(F.col("purchase_month") == F.col("cohort_month"), F.col("active_customers")))
    return (months.withColumn("cohort_size", size.over(Window.partitionBy("cohort_month")))
            .select("cohort_month", "purchase_month", "cohort_size", "active_customers", "purchases",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def score_fifths(df: DataFrame, key: str, measures: dict[str, Column], scratch: str) -> DataFrame:
    """Score each measure from 1 to 5: one more than the whole fifths of all rows with a strictly lower value.

    Nulls are the lowest values.  A row reaches score k + 1 when the value
    that closes the k-th fifth of all rows is below its own, so four values
    per measure are enough to score any number of rows.
    """
    total = df.count()
    closing = [-(-k * total // 5) for k in range(1, 5)]
    scores = []
    for name, measure in measures.items():
        value = F.coalesce(measure.cast("double"), F.lit(float("-inf")))
        ranked = with_serial(df.select(value.alias("_value"), key), ["_value", key], "_rank", f"{scratch}/{name}")
        cuts = dict(ranked.where(F.col("_rank").isin(closing)).select("_rank", "_value").collect())
        score = F.lit(1)
        for rank in closing if total else []:
            score += (value > F.lit(cuts[rank])).cast("int")
        scores.append(score.cast("int").alias(name))
    return df.select(key, *scores)
