"""The service's request log applied to whole tables.

Each REST handler changed one row per request.  Here a handler becomes
``(current table, requests) -> (new table, outcome per request)`` where the
request order is ``seq``.  Outcomes carry a ``reason`` for every rejected
request so nothing is silently dropped.

Checks that involve only the request and the stored table are plain joins.
Checks that depend on earlier accepted requests (e-mail uniqueness at the
moment of the request) go through ``ordered.iterate_to_fixpoint``; stock
goes through ``stockfold.replay_stock``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry import schemas
from basketry.functions import ids
from basketry.functions import jsonfields as J
from basketry.functions.rules import email_ok, record_errors
from basketry.operators import numbering
from basketry.operators.ordered import iterate_to_fixpoint
from basketry.operators.stockfold import replay_stock
from basketry.sources.spread import spread_for_cpu

EARLIEST = -(2 ** 62)
LATEST = 2 ** 62


def parsed_requests(requests: DataFrame, entity: str, action: str) -> DataFrame:
    """Requests of one kind with the body parsed once (``_v``) and ``body_ok``."""
    v = J.parse(F.col("body"))
    chosen = spread_for_cpu(requests.where((F.col("entity") == entity)
                                           & (F.col("action") == action)))
    return (chosen
                    .select("seq", "entity", "action", "target_id", "requested_at", "body",
                            v.alias("_v"))
                    .withColumn("body_ok", J.is_object_text(F.col("body"), F.col("_v")))
                    .drop("body"))


def _reason(*cases: tuple[Column, str]) -> Column:
    out = F.lit(None).cast("string")
    for cond, name in reversed(cases):
        out = F.when(cond, F.lit(name)).otherwise(out)
    return out


# ---------------------------------------------------------------- uniqueness

def resolve_email_claims(claims: DataFrame, holders: DataFrame, scratch: str,
                         ends: DataFrame | None = None) -> DataFrame:
    """Which e-mail-changing requests are accepted, in request order.

    ``claims``: seq, owner, email -- requests that set the owner's address
    (null clears it), already past every other check.  ``holders``: owner,
    email -- the addresses held before the first request.  A claim of a
    non-null address is refused when another owner holds it at that moment;
    refused claims change nothing.  ``ends`` (owner, end_seq), when given,
    says when an owner was deleted: from then on it holds no address.
    Returns the seq of accepted claims.
    """
    spark = claims.sparkSession
    claims.write.mode("overwrite").parquet(f"{scratch}/claims")
    claims = spark.read.parquet(f"{scratch}/claims")
    wanted = claims.where(F.col("email").isNotNull()).select("email").distinct()
    # Only holders of an address some request claims can block anything.
    (holders.join(wanted, "email", "left_semi")
            .select("owner", "email", F.lit(EARLIEST).alias("from_seq"))
            .write.mode("overwrite").parquet(f"{scratch}/holders"))
    start = spark.read.parquet(f"{scratch}/holders")

    def step(accepted: DataFrame) -> DataFrame:
        acc = claims.join(accepted.select("seq"), "seq", "left_semi").select(
            "owner", "email", F.col("seq").alias("from_seq"))
        moved = acc.select("owner").distinct()
        fixed = (start.join(moved, "owner", "left_anti")
                      .withColumn("to_seq", F.lit(LATEST)))
        nxt = F.lead("from_seq").over(Window.partitionBy("owner").orderBy("from_seq"))
        changing = (start.join(moved, "owner", "left_semi").unionByName(acc)
                         .withColumn("to_seq", F.coalesce(nxt, F.lit(LATEST))))
        segments = fixed.unionByName(changing).join(wanted, "email", "left_semi")
        if ends is not None:
            segments = (segments.join(ends, "owner", "left")
                                .withColumn("to_seq", F.least("to_seq", F.coalesce(
                                    "end_seq", F.lit(LATEST))))
                                .drop("end_seq"))
        segments = segments.select("email", F.col("owner").alias("_holder"), "from_seq",
                                   "to_seq")
        hits = (claims.where(F.col("email").isNotNull())
                      .join(segments, "email")
                      .where((F.col("_holder") != F.col("owner"))
                             & (F.col("from_seq") < F.col("seq"))
                             & (F.col("seq") < F.col("to_seq")))
                      .select("seq").distinct())
        return claims.join(hits, "seq", "left_anti")

    return iterate_to_fixpoint(claims, "seq", step, f"{scratch}/passes")


# -------------------------------------------------------------------- creates

def insert_records(requests: DataFrame, customers: DataFrame, sellers: DataFrame,
                   run_id: str, scratch: str) -> DataFrame:
    """Outcome of every customer, seller and product create.

    Rejected as 'invalid' when the body breaks its entity's rules, or as
    'duplicate_email' when the address is held by a stored record or by an
    earlier accepted create of the same entity.  Accepted customers and
    sellers get the next serial ids in request order; products get a new
    UUID; ``created_at`` is the request time.  Columns: seq, entity, accepted, reason, new_id, new_product_id,
    created_at, plus the typed body fields for appending.
    """
    v = J.parse(F.col("body"))
    creates = (spread_for_cpu(requests.where((F.col("action") == "create")
                                             & F.col("entity").isin("customer", "seller",
                                                                    "product")))
               .select("seq", "entity", "requested_at", "body", v.alias("_v")))
    errors = (F.when(F.col("entity") == "customer", record_errors(F.col("_v"), "customers"))
               .when(F.col("entity") == "seller", record_errors(F.col("_v"), "sellers"))
               .otherwise(record_errors(F.col("_v"), "products")))
    typed = creates.select(
        "seq", "entity", "requested_at",
        (J.is_object_text(F.col("body"), F.col("_v")) & (F.size(errors) == 0)).alias("valid"),
        *[J.get_string(F.col("_v"), f).alias(f) for f in
          ("first_name", "last_name", "email", "phone", "name", "address", "description",
           "category", "image")],
        J.get_double(F.col("_v"), "price").alias("price"),
        J.get_int(F.col("_v"), "stock").alias("stock"),
        J.get_long(F.col("_v"), "seller_id").alias("body_seller_id"))
    spark = requests.sparkSession
    typed.write.mode("overwrite").parquet(f"{scratch}/typed")
    typed = spark.read.parquet(f"{scratch}/typed")
    held = (customers.select(F.lit("customer").alias("entity"), "email")
            .unionByName(sellers.select(F.lit("seller").alias("entity"), "email"))
            .where(F.col("email").isNotNull()).distinct()
            .withColumn("_held", F.lit(True)))
    checked = typed.join(held, ["entity", "email"], "left")
    free = checked.where(F.col("valid") & F.col("_held").isNull() & (F.col("entity") != "product"))
    first = (free.groupBy("entity", "email").agg(F.min("seq").alias("_first")))
    judged = checked.join(first, ["entity", "email"], "left")
    is_email_entity = F.col("entity") != "product"
    dup = is_email_entity & (F.col("_held").isNotNull()
                             | (F.col("_first").isNotNull() & (F.col("_first") != F.col("seq"))))
    reason = _reason((~F.col("valid"), "invalid"), (dup, "duplicate_email"))
    judged = judged.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    judged.write.mode("overwrite").parquet(f"{scratch}/judged")
    judged = spark.read.parquet(f"{scratch}/judged")

    # One numbering pass over accepted customer and seller creates, ordered by
    # (entity, seq); each entity's numbers then restart after its greatest id.
    acc = judged.where(F.col("accepted") & (F.col("entity") != "product")).select("seq", "entity")
    numbered = numbering.with_serial(acc, ["entity", "seq"], "_g", f"{scratch}/serial")
    firsts = numbered.groupBy("entity").agg(F.min("_g").alias("_first_g"))
    tops = (customers.agg(F.max("customer_id").alias("_top")).select(
                F.lit("customer").alias("entity"), "_top")
            .unionByName(sellers.agg(F.max("seller_id").alias("_top")).select(
                F.lit("seller").alias("entity"), "_top")))
    new_ids = (numbered.join(F.broadcast(firsts), "entity").join(F.broadcast(tops), "entity")
               .select("seq", (F.coalesce(F.col("_top"), F.lit(0)) + F.col("_g")
                               - F.col("_first_g") + 1).alias("new_id")))
    out = judged.join(new_ids, "seq", "left")
    accepted = F.col("accepted")
    return out.select(
        "seq", "entity", "accepted", "reason", "new_id",
        F.when(accepted & (F.col("entity") == "product"),
               ids.uuid_from(run_id, F.lit("product"), F.col("seq"))).alias("new_product_id"),
        F.col("requested_at").alias("created_at"),
        "first_name", "last_name", "email", "phone", "name", "address", "description",
        "category", "price", "stock", "image", "body_seller_id")


# -------------------------------------------------------------------- patches

def _alive_keys(keys: DataFrame, ends: DataFrame | None) -> DataFrame:
    """Stored keys with the seq at which each was deleted (null when never)."""
    if ends is None:
        return keys.withColumn("end_seq", F.lit(None).cast("long"))
    return keys.join(ends, "owner", "left")


def _gone_after_end(joined: DataFrame) -> DataFrame:
    """Treat a request after its target's deletion as addressing no stored record."""
    gone = F.col("end_seq").isNotNull() & (F.col("seq") > F.col("end_seq"))
    return joined.withColumn("owner", F.when(gone, F.lit(None)).otherwise(F.col("owner")))


def _latest_present(df: DataFrame, key: str, fields: list[str], present: dict[str, Column]
                    ) -> DataFrame:
    """Per key, the value of each field from the last request where it counts."""
    aggs = [F.max(F.when(present[f], F.struct(F.col("seq"), F.col(f).alias("v")))).alias(f"_{f}")
            for f in fields]
    return df.groupBy(key).agg(*aggs)


def patch_customers(requests: DataFrame, customers: DataFrame, scratch: str,
                    ends: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(customer table after all patches, outcome per patch).

    Only fields sent with a non-null value overwrite; a field cannot be
    cleared.  A patch is refused when its body is not an object
    ('invalid_body'), its target is not a stored customer ('not_found'), a
    field breaks the customer rules ('invalid'), or it sets an address that
    another customer holds at that moment ('duplicate_email').  ``ends``
    (owner, end_seq) marks customers deleted by an earlier request: later
    patches of them are 'not_found' and their address is free afterwards.
    """
    fields = ["first_name", "last_name", "email", "phone"]
    p = parsed_requests(requests, "customer", "patch")
    current = customers.select(*schemas.CUSTOMER_COLUMNS)
    keys = _alive_keys(current.select(F.col("customer_id").cast("string").alias("target_id"),
                                      F.col("customer_id").alias("owner")), ends)
    errors = record_errors(F.col("_v"), "customers", require=False)
    typed = _gone_after_end(p.join(keys, "target_id", "left")).select(
        "seq", "target_id", "owner", "body_ok",
        F.coalesce(F.size(errors) == 0, F.lit(False)).alias("_fields_ok"),
        *[J.get_string(F.col("_v"), f).alias(f) for f in fields])
    static = _reason((~F.col("body_ok"), "invalid_body"), (F.col("owner").isNull(), "not_found"),
                     (~F.col("_fields_ok"), "invalid"))
    typed = typed.withColumn("_static", static)
    typed.write.mode("overwrite").parquet(f"{scratch}/patches")
    typed = typed.sparkSession.read.parquet(f"{scratch}/patches")
    ok = typed.where(F.col("_static").isNull())
    claims = ok.where(F.col("email").isNotNull()).select("seq", "owner", "email")
    accepted_claims = resolve_email_claims(
        claims, current.select(F.col("customer_id").alias("owner"), "email"), f"{scratch}/email",
        ends)
    blocked = claims.join(accepted_claims, "seq", "left_anti").select(
        "seq", F.lit(True).alias("_blocked"))
    outcome = (typed.join(blocked, "seq", "left")
                    .withColumn("reason", F.coalesce(
                        F.col("_static"),
                        F.when(F.col("_blocked"), F.lit("duplicate_email"))))
                    .withColumn("accepted", F.col("reason").isNull()))
    applied = outcome.where("accepted")
    latest = _latest_present(applied, "owner", fields,
                             {f: F.col(f).isNotNull() for f in fields})
    table = (current.join(latest, current["customer_id"] == latest["owner"], "left")
                    .select("customer_id",
                            *[F.coalesce(F.col(f"_{f}.v"), F.col(f)).alias(f) for f in fields],
                            "created_at"))
    return table, outcome.select("seq", "target_id", "accepted", "reason",
                                 *fields)


def patch_sellers(requests: DataFrame, sellers: DataFrame, scratch: str,
                  ends: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(seller table after all patches, outcome per patch).

    Every field present in the body overwrites, a JSON null clearing it.  A
    patch is refused when its body is not an object, its target is not a
    seller, a non-null address is badly formed ('invalid'), or the address
    is held by another seller at that moment ('duplicate_email').
    """
    fields = ["name", "email", "phone", "address"]
    p = parsed_requests(requests, "seller", "patch")
    current = sellers.select(*schemas.SELLER_COLUMNS)
    keys = _alive_keys(current.select(F.col("seller_id").cast("string").alias("target_id"),
                                      F.col("seller_id").alias("owner")), ends)
    v = F.col("_v")
    typed = _gone_after_end(p.join(keys, "target_id", "left")).select(
        "seq", "target_id", "owner", "body_ok",
        *[J.is_present(v, f).alias(f"_has_{f}") for f in fields],
        *[J.get_text_any(v, f).alias(f) for f in fields])
    bad_email = F.col("email").isNotNull() & ~email_ok(F.col("email"))
    static = _reason((~F.col("body_ok"), "invalid_body"), (F.col("owner").isNull(), "not_found"),
                     (F.coalesce(bad_email, F.lit(False)), "invalid"))
    typed = typed.withColumn("_static", static)
    typed.write.mode("overwrite").parquet(f"{scratch}/patches")
    typed = typed.sparkSession.read.parquet(f"{scratch}/patches")
    ok = typed.where(F.col("_static").isNull())
    claims = ok.where("_has_email").select("seq", "owner", "email")
    accepted_claims = resolve_email_claims(
        claims, current.select(F.col("seller_id").alias("owner"), "email"), f"{scratch}/email",
        ends)
    blocked = claims.join(accepted_claims, "seq", "left_anti").select(
        "seq", F.lit(True).alias("_blocked"))
    outcome = (typed.join(blocked, "seq", "left")
                    .withColumn("reason", F.coalesce(
                        F.col("_static"),
                        F.when(F.col("_blocked"), F.lit("duplicate_email"))))
                    .withColumn("accepted", F.col("reason").isNull()))
    applied = outcome.where("accepted")
    latest = _latest_present(applied, "owner", fields,
                             {f: F.col(f"_has_{f}") for f in fields})
    table = (current.join(latest, current["seller_id"] == latest["owner"], "left")
                    .select("seller_id",
                            *[F.when(F.col(f"_{f}").isNotNull(), F.col(f"_{f}.v"))
                               .otherwise(F.col(f)).alias(f) for f in fields],
                            "created_at"))
    return table, outcome.select("seq", "target_id", "accepted", "reason", *fields)


def replace_products(requests: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(product table after all replacements, outcome per replacement).

    The six editable fields are all replaced (an omitted image becomes
    null); id and seller stay.  The last accepted replacement wins.
    """
    p = parsed_requests(requests, "product", "replace")
    current = products.select(*schemas.PRODUCT_FULL_COLUMNS)
    keys = current.select(F.col("product_id").alias("target_id"), F.lit(True).alias("_known"))
    v = F.col("_v")
    errors = record_errors(v, "products")
    typed = p.join(keys, "target_id", "left").select(
        "seq", "target_id",
        _reason((~F.col("body_ok"), "invalid_body"), (F.col("_known").isNull(), "not_found"),
                (~F.coalesce(F.size(errors) == 0, F.lit(False)), "invalid")).alias("reason"),
        J.get_string(v, "name").alias("product_name"),
        J.get_string(v, "description").alias("description"),
        J.get_string(v, "category").alias("category"),
        J.get_double(v, "price").alias("price"),
        J.get_int(v, "stock").alias("stock_quantity"),
        J.get_string(v, "image").alias("image")).withColumn("accepted", F.col("reason").isNull())
    editable = ["product_name", "description", "category", "price", "stock_quantity", "image"]
    last = (typed.where("accepted")
                 .groupBy("target_id")
                 .agg(F.max(F.struct("seq", *editable)).alias("_r")))
    table = (current.join(last, current["product_id"] == last["target_id"], "left")
                    .select("product_id",
                            *[F.when(F.col("_r").isNotNull(), F.col(f"_r.{c}"))
                               .otherwise(F.col(c)).alias(c) for c in editable[:5]],
                            F.when(F.col("_r").isNotNull(), F.col("_r.image"))
                             .otherwise(F.col("image")).alias("image"),
                            "seller_id")
                    .select(*schemas.PRODUCT_FULL_COLUMNS))
    return table, typed


# -------------------------------------------------------------------- deletes

def delete_records(requests: DataFrame, customers: DataFrame, sellers: DataFrame,
                   products: DataFrame, purchases: DataFrame) -> dict[str, DataFrame]:
    """Deletes of customers, sellers and products by key, with no cascade.

    A delete of a key that does not exist at that moment (never stored, or
    deleted by an earlier request) is refused.  Purchases keep their rows
    with the deleted reference set to null; products of a deleted seller
    keep theirs with a null seller.  Returns the new tables, the purchases
    and the outcome per delete.
    """
    dels = requests.where((F.col("action") == "delete")
                          & F.col("entity").isin("customer", "seller", "product"))
    keys = (customers.select(F.lit("customer").alias("entity"),
                             F.col("customer_id").cast("string").alias("target_id"))
            .unionByName(sellers.select(F.lit("seller").alias("entity"),
                                        F.col("seller_id").cast("string").alias("target_id")))
            .unionByName(products.select(F.lit("product").alias("entity"),
                                         F.col("product_id").alias("target_id")))
            .distinct().withColumn("_exists", F.lit(True)))
    known = dels.join(keys, ["entity", "target_id"], "left")
    first = (known.where(F.col("_exists").isNotNull())
                  .groupBy("entity", "target_id").agg(F.min("seq").alias("_first")))
    outcome = (known.join(first, ["entity", "target_id"], "left")
                    .select("seq", "entity", "target_id",
                            _reason((F.col("_exists").isNull(), "not_found"),
                                    (F.col("_first") != F.col("seq"), "already_deleted"))
                            .alias("reason"))
                    .withColumn("accepted", F.col("reason").isNull()))
    gone = outcome.where("accepted").select("entity", "target_id")

    def gone_of(entity: str, col: str, cast: str | None) -> DataFrame:
        g = gone.where(F.col("entity") == entity).select(F.col("target_id").alias("_gone"))
        if cast:
            g = g.select(F.col("_gone").try_cast(cast).alias("_gone"))
        return g.withColumn(f"_del_{col}", F.lit(True)).withColumnRenamed("_gone", col)

    del_c = gone_of("customer", "customer_id", "bigint")
    del_s = gone_of("seller", "seller_id", "bigint")
    del_p = gone_of("product", "product_id", None)
    nulled = (purchases.join(del_c, "customer_id", "left")
                       .join(del_s, "seller_id", "left")
                       .join(del_p, "product_id", "left"))
    cols = []
    for c in schemas.PURCHASE_COLUMNS:
        if c in ("customer_id", "seller_id", "product_id"):
            cols.append(F.when(F.col(f"_del_{c}").isNull(), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    new_products = (products.join(del_p, "product_id", "left_anti")
                            .join(del_s, "seller_id", "left")
                            .withColumn("seller_id", F.when(F.col("_del_seller_id").isNull(),
                                                            F.col("seller_id")))
                            .drop("_del_seller_id"))
    return {
        "purchases": nulled.select(*cols),
        "customers": customers.join(del_c, "customer_id", "left_anti"),
        "sellers": sellers.join(del_s, "seller_id", "left_anti"),
        "products": new_products,
        "outcome": outcome,
    }


# ------------------------------------------------------------------ purchases

def purchase_creates(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase creates, typed and priced against the current products.

    status: 'invalid' (body breaks the purchase rules), 'unknown_product'
    or 'priced'.  A null or zero price takes the list price; a missing time
    takes the request time.
    """
    p = parsed_requests(requests, "purchase", "create")
    v = F.col("_v")
    errors = record_errors(v, "purchases")
    typed = p.select(
        "seq", "requested_at",
        (F.col("body_ok") & F.coalesce(F.size(errors) == 0, F.lit(False))).alias("valid"),
        J.get_string(v, "product_id").alias("product_id"),
        J.get_long(v, "customer_id").alias("customer_id"),
        J.get_long(v, "seller_id").alias("seller_id"),
        J.get_int(v, "quantity").alias("quantity"),
        J.get_double(v, "price_at_time").alias("_price"),
        J.get_timestamp(v, "purchased_at").alias("_time"))
    dim = products.select("product_id", F.col("price").alias("_list_price"),
                          F.col("stock_quantity").alias("_stock"), F.lit(True).alias("_known"))
    joined = typed.join(dim, "product_id", "left")
    status = (F.when(~F.col("valid"), F.lit("invalid"))
               .when(F.col("_known").isNull(), F.lit("unknown_product"))
               .otherwise(F.lit("priced")))
    priced = status == "priced"
    price = F.when(F.col("_price").isNull() | (F.col("_price") == 0), F.col("_list_price")) \
             .otherwise(F.col("_price"))
    return joined.select(
        "seq", status.alias("status"), "product_id", "customer_id", "seller_id", "quantity",
        F.when(priced, price).alias("price_at_time"),
        F.when(priced, price * F.col("quantity")).alias("total_price"),
        F.when(priced, F.coalesce(F.col("_time"), F.col("requested_at"))).alias("purchased_at"),
        "_stock")


def stock_start(products: DataFrame) -> DataFrame:
    return products.select("product_id", F.coalesce(F.col("stock_quantity"), F.lit(0))
                           .cast("long").alias("start_stock"))


def reserve_stock(creates: DataFrame, products: DataFrame, scratch: str) -> DataFrame:
    """Valid creates in request order against each product's stock.

    Requests for unknown products are refused with a null ``stock_after``.
    """
    valid = creates.where(F.col("status") != "invalid")
    known = valid.where(F.col("status") == "priced").select(
        "seq", "product_id", F.lit("create").alias("kind"), "quantity")
    folded = replay_stock(known, stock_start(products), scratch).select(
        "seq", "accepted", F.col("stock_after").cast("int").alias("stock_after"))
    return (valid.join(folded, "seq", "left")
                 .select("seq", "product_id", "quantity",
                         F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"),
                         "stock_after"))


def create_purchases(creates: DataFrame, products: DataFrame, run_id: str,
                     scratch: str) -> DataFrame:
    """Purchase creation end to end: validate, check product, reserve stock, price."""
    reserved = reserve_stock(creates, products, scratch).select(
        "seq", F.col("accepted").alias("_acc"), F.col("stock_after").alias("_after"))
    j = creates.join(reserved, "seq", "left")
    status = (F.when(F.col("status") != "priced", F.col("status"))
               .when(F.col("_acc"), F.lit("accepted"))
               .otherwise(F.lit("insufficient_stock")))
    ok = status == "accepted"
    return j.select(
        "seq", status.alias("status"), "product_id", "quantity",
        F.when(ok, F.col("price_at_time")).alias("price_at_time"),
        F.when(ok, F.col("total_price")).alias("total_price"),
        F.when(ok, F.col("purchased_at")).alias("purchased_at"),
        F.when(ok, F.col("_after")).alias("stock_after"),
        F.when(ok, ids.uuid_from(run_id, F.lit("purchase"), F.col("seq"))).alias("purchase_id"),
        "customer_id", "seller_id")


def cancellations(requests: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(first cancel per stored purchase id, outcome per cancel request)."""
    cancels = requests.where((F.col("entity") == "purchase") & (F.col("action") == "delete"))
    stored_ids = (stored.where(F.col("purchase_id").isNotNull())
                        .select(F.col("purchase_id").alias("target_id")).distinct())
    matching = cancels.join(stored_ids, "target_id", "left_semi")
    first = matching.groupBy("target_id").agg(F.min("seq").alias("seq"))
    outcome = (cancels.join(first.withColumn("_first", F.lit(True)), ["target_id", "seq"], "left")
                      .join(stored_ids.withColumn("_stored", F.lit(True)), "target_id", "left")
                      .select("seq", "target_id",
                              _reason((F.col("_stored").isNull(), "not_found"),
                                      (F.col("_first").isNull(), "already_cancelled"))
                              .alias("reason"))
                      .withColumn("accepted", F.col("reason").isNull()))
    return first, outcome


def returned_units(first: DataFrame, stored: DataFrame) -> DataFrame:
    """Units each accepted cancel gives back, per (cancel seq, product)."""
    rows = stored.where(F.col("purchase_id").isNotNull()).select(
        F.col("purchase_id").alias("target_id"), "product_id",
        F.coalesce(F.col("quantity"), F.lit(0)).cast("long").alias("units"))
    return (first.join(rows, "target_id")
                 .groupBy("seq", "product_id").agg(F.sum("units").alias("units")))


def cancel_purchases(requests: DataFrame, stored: DataFrame, products: DataFrame
                     ) -> dict[str, DataFrame]:
    """Cancel purchases and return their units to the current products."""
    first, outcome = cancellations(requests, stored)
    returns = returned_units(first, stored)
    per_product = returns.groupBy("product_id").agg(F.sum("units").alias("units_returned"))
    stock = (stock_start(products).join(per_product, "product_id")
             .select("product_id", "units_returned",
                     (F.col("start_stock") + F.col("units_returned")).alias("stock_quantity")))
    remaining = stored.join(first.select(F.col("target_id").alias("purchase_id")),
                            "purchase_id", "left_anti")
    return {"stock": stock, "purchases": remaining, "outcome": outcome}


def stock_ledger(creates: DataFrame, requests: DataFrame, stored: DataFrame,
                 products: DataFrame, scratch: str) -> DataFrame:
    """Final stock per product after replaying creates and cancellations together."""
    known = creates.where(F.col("status") == "priced").select(
        "seq", "product_id", F.lit("create").alias("kind"), "quantity")
    first, _ = cancellations(requests, stored)
    returns = returned_units(first, stored).select(
        "seq", "product_id", F.lit("return").alias("kind"), F.col("units").alias("quantity"))
    start = stock_start(products)
    current_ids = start.select("product_id")
    events = known.unionByName(returns.join(current_ids, "product_id", "left_semi")
                               .select("seq", "product_id", "kind",
                                       F.col("quantity").cast("int")))
    folded = replay_stock(events, start, scratch)
    totals = folded.groupBy("product_id").agg(
        F.sum(F.when((F.col("kind") == "create") & F.col("accepted"), F.col("quantity"))
               .otherwise(0)).alias("units_reserved"),
        F.sum(F.when(F.col("kind") == "return", F.col("quantity")).otherwise(0))
         .alias("units_returned"))
    return (start.join(totals, "product_id", "left")
                 .select("product_id", "start_stock",
                         F.coalesce("units_reserved", F.lit(0)).cast("long").alias("units_reserved"),
                         F.coalesce("units_returned", F.lit(0)).cast("long").alias("units_returned"))
                 .withColumn("stock_quantity", F.col("start_stock") - F.col("units_reserved")
                             + F.col("units_returned")))


def apply_stock(products: DataFrame, folded: DataFrame) -> DataFrame:
    """Products with ``stock_quantity`` set to the stock left after the last replayed request."""
    last = (folded.where(F.col("stock_after").isNotNull())
                  .groupBy("product_id")
                  .agg(F.max_by("stock_after", "seq").alias("_left")))
    return (products.join(last, "product_id", "left")
                    .withColumn("stock_quantity",
                                F.coalesce(F.col("_left").cast("int"), F.col("stock_quantity")))
                    .drop("_left"))
