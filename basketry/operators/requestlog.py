"""The whole request log in one order over all entities.

Whether a request is accepted depends on the state that all earlier accepted
requests left: which customers, sellers and products live, who holds which
address, and how much stock remains.  The log is parsed once, then judged for
whole tables:

* customers and sellers together, by iterating over all their requests until
  nothing changes (see ``ordered``).  Each pass numbers the accepted creates,
  derives every record's life span and looks up each request in it.  Whether
  an address is taken is a running count of its holders, so an address that
  very many requests ask for gives output in proportion to them;
* products by life spans alone, since their new ids cannot be guessed;
* stock by one replay in which replacements set it, accepted purchases take
  from it and cancellations return to it (see ``stockfold``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.functions import jsonfields as J
from basketry.functions.rules import email_ok, record_errors
from basketry.operators import changes
from basketry.operators.changes import EARLIEST, LATEST
from basketry.operators.numbering import with_serial
from basketry.operators.ordered import iterate_to_fixpoint
from basketry.operators.stockfold import replay_stock
from basketry.sources.spread import spread_for_cpu

PEOPLE = {"customer": ["first_name", "last_name", "email", "phone"], "seller": ["name", "email", "phone", "address"]}
PRODUCT_FIELDS = ["name", "description", "category", "image"]


def parse_log(requests: DataFrame) -> DataFrame:
    """Every request typed, with ``valid`` for a handled kind whose body keeps its rules.

    ``sent_<field>`` holds the value that a customer or seller request gives a
    text field, and is null if it leaves the field alone; a seller's patch can
    also give null, which clears it.
    """
    v = F.col("_v")
    kind = F.concat_ws(" ", "entity", "action")
    rows = spread_for_cpu(requests).select("seq", "entity", "action", "target_id", "requested_at", "body", J.parse(F.col("body")).alias("_v"))
    body_ok = J.is_object_text(F.col("body"), v)
    address = J.get_text_any(v, "email")
    rules = {
        "customer create": F.size(record_errors(v, "customers")) == 0,
        "customer patch": F.size(record_errors(v, "customers", require=False)) == 0,
        "seller create": F.size(record_errors(v, "sellers")) == 0,
        "seller patch": address.isNull() | email_ok(address),
        "product create": F.size(record_errors(v, "products")) == 0,
        "product replace": F.size(record_errors(v, "products")) == 0,
        "purchase create": F.size(record_errors(v, "purchases")) == 0,
    }
    valid = reduce(lambda rest, rule: F.when(kind == rule[0], body_ok & rule[1]).otherwise(rest), rules.items(),
                   F.coalesce(F.col("action") == "delete", F.lit(False)) & F.col("entity").isin(*PEOPLE, "product", "purchase"))

    def text(field: str) -> Column:
        return F.when(kind == "seller patch", J.get_text_any(v, field)).otherwise(J.get_string(v, field))

    def is_sent(field: str) -> Column:
        return F.when(kind == "seller patch", J.is_present(v, field)).otherwise(J.get_string(v, field).isNotNull())

    fields = list(dict.fromkeys(PEOPLE["customer"] + PEOPLE["seller"]))
    return rows.select(
        "seq", "entity", "action", "target_id", "requested_at", F.coalesce(valid, F.lit(False)).alias("valid"),
        *[F.when(F.col("entity").isin(*PEOPLE) & is_sent(f), F.struct(text(f).alias("v"))).alias(f"sent_{f}") for f in fields],
        *[J.get_string(v, f).alias(f) for f in PRODUCT_FIELDS],
        J.get_double(v, "price").alias("price"), J.get_int(v, "stock").alias("stock"),
        J.get_string(v, "product_id").alias("product_id"), J.get_long(v, "customer_id").alias("customer_id"),
        J.get_long(v, "seller_id").alias("seller_id"), J.get_int(v, "quantity").alias("quantity"),
        J.get_double(v, "price_at_time").alias("price_at_time"), J.get_timestamp(v, "purchased_at").alias("purchased_at"))


def _owner() -> Column:
    """The key that a request names; null unless its text is exactly that number."""
    key = F.col("target_id").try_cast("bigint")
    return F.when(key.cast("string") == F.col("target_id"), key)


def _first_delete(people: DataFrame, born: DataFrame) -> DataFrame:
    """``born`` (entity, owner, from_seq) with ``end_seq``, the first delete after it or ``LATEST``."""
    ends = (people.where("action = 'delete'").select("entity", "owner", "seq").join(born, ["entity", "owner"])
            .where("seq > from_seq").groupBy("entity", "owner").agg(F.min("seq").alias("end_seq")))
    return born.join(ends, ["entity", "owner"], "left").withColumn("end_seq", F.coalesce("end_seq", F.lit(LATEST)))


def _taken(claims: DataFrame, held: DataFrame) -> DataFrame:
    """``seq`` of the claims whose address another record holds at that moment.

    ``claims``: entity, email, owner, seq; ``held``: entity, email, owner,
    from_seq, to_seq.  Holders are counted along the log, first all of an
    address and then the claimant itself.
    """
    marks = (held.select("entity", "email", "owner", F.col("from_seq").alias("at"), F.lit(1).alias("step"))
             .unionByName(held.select("entity", "email", "owner", F.col("to_seq").alias("at"), F.lit(-1).alias("step")))
             .unionByName(claims.select("entity", "email", "owner", F.col("seq").alias("at"), F.lit(0).alias("step"))))
    until_now = [F.col("at"), F.abs("step")]  # a claim is judged before the changes of its own request

    def holders(*key: str) -> Column:
        return F.sum("step").over(Window.partitionBy(*key).orderBy(*until_now).rowsBetween(Window.unboundedPreceding, 0))

    return (marks.withColumn("_all", holders("entity", "email")).withColumn("_own", holders("entity", "email", "owner"))
            .where("step = 0 AND _all > _own").select(F.col("at").alias("seq")))


def judge_people(log: DataFrame, stored: DataFrame, scratch: str) -> tuple[DataFrame, DataFrame]:
    """(outcome of every customer and seller request, life span of every record).

    ``stored``: entity, owner, email before the first request.  The outcome
    has seq, owner (of creates the new key) and reason, null if accepted; the
    life spans have entity, owner, from_seq and end_seq.
    """
    spark = log.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    people = written(log.where(F.col("entity").isin(*PEOPLE)).select(
        "seq", "entity", "action", "valid", _owner().alias("owner"), F.col("sent_email").isNotNull().alias("sets_email"),
        F.col("sent_email.v").alias("email")), "people")
    candidates = people.where("valid AND (action = 'create' OR owner IS NOT NULL)")
    # Only records that some request names, or whose address it wants, can change an outcome.
    named = candidates.where("action != 'create'").select("entity", "owner").distinct().withColumn("_named", F.lit(True))
    wanted = candidates.where("email IS NOT NULL").select("entity", "email").distinct().withColumn("_wanted", F.lit(True))
    start = written(stored.join(named, ["entity", "owner"], "left").join(wanted, ["entity", "email"], "left")
                    .where("_named OR _wanted").select("entity", "owner", "email"), "start")
    tops = stored.groupBy("entity").agg(F.max("owner").alias("_top"))
    passes = iter(range(1_000_000_000))

    def created(accepted: DataFrame) -> DataFrame:
        """``entity, seq, owner`` of the accepted creates: the numbers after each entity's greatest stored key."""
        new = candidates.where("action = 'create'").join(accepted.select("seq"), "seq", "left_semi").select("entity", "seq")
        numbered = with_serial(new, ["entity", "seq"], "_g", f"{scratch}/serial-{next(passes):04d}")
        firsts = numbered.groupBy("entity").agg(F.min("_g").alias("_first"))
        return (numbered.join(F.broadcast(firsts), "entity").join(F.broadcast(tops), "entity", "left")
                .select("entity", "seq", (F.coalesce("_top", F.lit(0)) + F.col("_g") - F.col("_first") + 1).alias("owner")))

    def lives(new: DataFrame, initial: DataFrame) -> DataFrame:
        born = initial.select("entity", "owner", F.lit(EARLIEST).alias("from_seq")).unionByName(
            new.select("entity", "owner", F.col("seq").alias("from_seq")))
        return _first_delete(candidates, born)

    def found(spans: DataFrame) -> DataFrame:
        return (candidates.where("action != 'create'").join(spans, ["entity", "owner"])
                .where("from_seq < seq AND seq <= end_seq").select("seq", "entity", "owner", "email", "sets_email"))

    def step(accepted: DataFrame) -> DataFrame:
        new = created(accepted)
        spans = lives(new, start)
        named_ones = found(spans)
        creates = (candidates.where("action = 'create'").select("seq", "entity", "email", "sets_email")
                   .join(new.select("seq", "owner"), "seq", "left"))
        asking = named_ones.unionByName(creates, allowMissingColumns=True)
        moves = (start.select("entity", "owner", "email", F.lit(EARLIEST).alias("from_seq"))
                 .unionByName(asking.where("sets_email").join(accepted.select("seq"), "seq", "left_semi")
                              .select("entity", "owner", "email", F.col("seq").alias("from_seq"))))
        following = F.lead("from_seq").over(Window.partitionBy("entity", "owner").orderBy("from_seq"))
        held = (moves.withColumn("to_seq", following).join(spans.select("entity", "owner", "end_seq"), ["entity", "owner"])
                .withColumn("to_seq", F.least(F.coalesce("to_seq", F.lit(LATEST)), "end_seq")).where("email IS NOT NULL"))
        blocked = _taken(asking.where("sets_email AND email IS NOT NULL"), held)
        return asking.select("seq").join(blocked, "seq", "left_anti")

    accepted = iterate_to_fixpoint(candidates, "seq", step, f"{scratch}/passes").withColumn("_accepted", F.lit(True))
    new = written(created(accepted), "created")
    alive = found(lives(new, start)).select("seq", F.lit(True).alias("_found"))
    name = F.initcap("entity")
    outcome = (people.join(accepted, "seq", "left").join(alive, "seq", "left")
               .join(new.select("seq", F.col("owner").alias("_new")), "seq", "left")
               .select("seq", F.coalesce("_new", "owner").alias("owner"),
                       F.when(~F.col("valid"), "invalid")
                        .when((F.col("action") != "create") & F.col("_found").isNull(), F.concat(name, F.lit(" not found")))
                        .when(F.col("_accepted").isNull(), "duplicate_email").alias("reason")))
    return written(outcome, "outcome"), written(lives(new, stored), "lives")


def judge_products(log: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(seq and reason of every product request, product_id and end_seq of every stored product)."""
    own = log.where("entity = 'product'")
    ends = own.where("action = 'delete'").groupBy("target_id").agg(F.min("seq").alias("end_seq"))
    lives = (products.select("product_id").join(ends, products["product_id"] == ends["target_id"], "left")
             .select("product_id", F.coalesce("end_seq", F.lit(LATEST)).alias("end_seq")))
    outcome = (own.drop("product_id").join(lives, own["target_id"] == lives["product_id"], "left")
               .select("seq", F.when(~F.col("valid"), "invalid")
                       .when((F.col("action") != "create") & ~F.coalesce(F.col("seq") <= F.col("end_seq"), F.lit(False)), "Product not found").alias("reason")))
    return outcome, lives


def judge_purchases(log: DataFrame, products: DataFrame, product_outcome: DataFrame, product_lives: DataFrame, people: DataFrame,
                    stored: DataFrame, scratch: str) -> tuple[DataFrame, DataFrame]:
    """(outcome of every purchase request with its price, stock after the last request per product).

    ``people`` and ``product_lives`` are life spans, ``stored`` the purchases
    before the first request.
    """
    spark = log.sparkSession

    def alive(entity: str) -> DataFrame:
        return people.where(F.col("entity") == entity).select(F.col("owner").alias(f"{entity}_id"), F.col("from_seq").alias(f"_{entity}_from"),
                                                              F.col("end_seq").alias(f"_{entity}_end"))

    creates = (log.where("entity = 'purchase' AND action = 'create'")
               .join(product_lives, "product_id", "left").join(alive("customer"), "customer_id", "left").join(alive("seller"), "seller_id", "left")
               .withColumn("_product", F.coalesce(F.col("seq") < F.col("end_seq"), F.lit(False)))
               .withColumn("_people", F.coalesce(F.expr("seq > _customer_from AND seq < _customer_end AND seq > _seller_from AND seq < _seller_end"), F.lit(False))))
    creates.write.mode("overwrite").parquet(f"{scratch}/creates")
    creates = spark.read.parquet(f"{scratch}/creates")
    first, cancels = changes.cancellations(log, stored)
    replacements = (log.where("entity = 'product' AND action = 'replace'").join(product_outcome.where("reason IS NULL"), "seq", "left_semi")
                    .select("seq", F.col("target_id").alias("product_id"), "price", "stock"))
    moves = (creates.where("valid AND _product").select("seq", "product_id", F.when(F.col("_people"), "create").otherwise("check").alias("kind"), "quantity")
             .unionByName(changes.returned_units(first, stored).join(product_lives, "product_id").where("seq < end_seq")
                          .select("seq", "product_id", F.lit("return").alias("kind"), F.col("units").alias("quantity")))
             .unionByName(replacements.select("seq", "product_id", F.lit("set").alias("kind"), F.col("stock").alias("quantity"))))
    replay_stock(moves, changes.stock_start(products), f"{scratch}/stock").write.mode("overwrite").parquet(f"{scratch}/moves")
    moved = spark.read.parquet(f"{scratch}/moves")

    listed = products.select("product_id", F.col("price").alias("_list"))
    replaced = replacements.select(F.col("seq").alias("set_seq"), F.col("price").alias("_replaced"))
    priced = (creates.join(moved.where("kind IN ('create', 'check')").select("seq", "accepted", "set_seq"), "seq", "left")
              .join(listed, "product_id", "left").join(replaced, "set_seq", "left"))
    given = F.when(F.col("price_at_time") != 0, F.col("price_at_time"))
    price = F.coalesce(given, F.when(F.col("set_seq").isNotNull(), F.col("_replaced")).otherwise(F.col("_list")))
    outcome = priced.select(
        "seq", F.when(~F.col("valid"), "invalid").when(~F.col("_product"), "Product not found")
        .when(~F.coalesce("accepted", F.lit(False)), "Not enough stock available").when(~F.col("_people"), "unknown_reference").alias("reason"),
        price.alias("price_at_time"), (price * F.col("quantity")).alias("total_price"),
        F.coalesce("purchased_at", "requested_at").alias("purchased_at"))
    refused = cancels.select("seq", F.when(F.col("reason").isNotNull(), "Purchase not found").alias("reason"))
    return outcome.unionByName(refused, allowMissingColumns=True), moved.groupBy("product_id").agg(F.max_by("stock_after", "seq").alias("stock"))


def versions(log: DataFrame, outcome: DataFrame, lives: DataFrame, entity: str, stored: DataFrame, key: str) -> DataFrame:
    """Every version of every customer or seller, whole: ``from_seq`` (null for the stored one) to ``to_seq``.

    Fields that a request leaves out keep their last value.
    """
    fields = PEOPLE[entity]
    own = log.where((F.col("entity") == entity) & F.col("action").isin("create", "patch")).join(outcome.where("reason IS NULL").select("seq", "owner"), "seq")
    rows = (stored.select(F.col(key).alias("owner"), F.lit(None).cast("long").alias("from_seq"), "created_at",
                          *[F.struct(F.col(f).alias("v")).alias(f) for f in fields])
            .unionByName(own.select("owner", F.col("seq").alias("from_seq"), F.when(F.col("action") == "create", F.col("requested_at")).alias("created_at"),
                                    *[F.col(f"sent_{f}").alias(f) for f in fields])))
    order = Window.partitionBy("owner").orderBy(F.asc_nulls_first("from_seq"))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    ends = lives.where((F.col("entity") == entity) & (F.col("end_seq") < LATEST)).select("owner", "end_seq")
    return (rows.withColumn("to_seq", F.lead("from_seq").over(order))
            .withColumns({f: F.last(f, ignorenulls=True).over(so_far) for f in [*fields, "created_at"]})
            .join(ends, "owner", "left")
            .select(F.col("owner").alias(key), "from_seq", F.coalesce("to_seq", "end_seq").alias("to_seq"), *[F.col(f"{f}.v").alias(f) for f in fields], "created_at"))
