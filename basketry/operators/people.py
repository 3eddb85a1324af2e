"""Customer records that belong to one person.

Records are linked by shared email addresses, and links carry on from record
to record.  Each address links its records to the smallest of them, so an
address that very many records share costs one link a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def same_address(email: Column) -> Column:
    """Equal for addresses that differ only in letter case or in spaces around them; null if nothing is left."""
    # A capital sigma has two small forms.
    plain = F.translate(F.lower(F.trim(email)), "ς", "σ")
    return F.when(plain != "", plain)


def connected(links: DataFrame, scratch: str) -> DataFrame:
    """``id, root`` for every id above the smallest one, ``root``, that links lead to.

    ``links`` has pairs ``id > root``.  Each pass ties the larger neighbours of
    every id to its smallest neighbour, then the smaller ones, until every
    group is a star around its smallest id.  A pass is linear in the links,
    and long chains take few passes.
    """
    spark = links.sparkSession

    def written(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.distinct().write.parquet(f"{scratch}/{name}")
        stored = spark.read.schema("id long, root long").parquet(f"{scratch}/{name}")
        mark = stored.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "root")), F.sum(F.xxhash64("root", "id").cast("decimal(38,0)")))
        return stored, tuple(mark.first())

    current, mark = written(links.select("id", "root"), "links-000")
    turn = 0
    while True:
        turn += 1
        both = current.unionByName(current.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.least(F.min("root"), F.col("id")).alias("_least"))
        larger = both.where("root > id").join(least, "id").select(F.col("root").alias("id"), F.col("_least").alias("root"))
        larger, _ = written(larger, f"larger-{turn:03d}")
        least = larger.groupBy("id").agg(F.min("root").alias("_least"))
        smaller = larger.join(least, "id").where("root > _least").select(F.col("root").alias("id"), F.col("_least").alias("root"))
        current, now = written(smaller.unionByName(least.withColumnRenamed("_least", "root")), f"links-{turn:03d}")
        if now == mark:
            return current
        mark = now


def merge_customers(exports: DataFrame, scratch: str) -> DataFrame:
    """``person_id``, the smallest id of the person, and their number of ``records`` for every customer id."""
    known = exports.where("customer_id IS NOT NULL")
    addresses = known.select("customer_id", same_address(F.col("email")).alias("_address")).where("_address IS NOT NULL").distinct()
    first = addresses.groupBy("_address").agg(F.min("customer_id").alias("root"))
    links = addresses.join(first, "_address").where("customer_id > root").select(F.col("customer_id").alias("id"), "root")
    roots = connected(links, scratch).withColumnRenamed("id", "customer_id")
    persons = (known.select("customer_id").distinct().join(roots, "customer_id", "left")
               .select("customer_id", F.coalesce("root", "customer_id").alias("person_id")))
    return persons.join(persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("records")), "person_id").select(
        "customer_id", "person_id", "records")
