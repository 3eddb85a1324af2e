"""Bulk API requests: one JSON body holding an array of records.

The service refuses a bulk request whole when its body does not parse or
any record breaks a rule.  Validation happens inside each body with
higher-order array functions (``transform`` / ``forall``), so deciding a
request needs no shuffle however many records it carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import ids
from basketry.functions import jsonfields as J
from basketry.functions.rules import record_errors
from basketry.sources.messages import keep_rows
from basketry.sources.spread import spread_for_cpu

BULK_ENTITIES = ("purchases", "customers", "products")


def _with_errors(entity: str):
    def build(r):
        return F.struct(r.alias("rec"), record_errors(r, entity).alias("errors"))
    return build


def _checked_records(bulk: DataFrame) -> DataFrame:
    """Requests with ``_recs`` = array of (record, errors) and ``body_ok``/``accepted`` flags."""
    v = J.parse(F.col("body"))
    parsed = spread_for_cpu(bulk).select("*", v.alias("_v"))
    cases = None
    for entity in BULK_ENTITIES:
        arr = J.get_array(F.col("_v"), entity)
        recs = F.transform(arr, _with_errors(entity))
        cases = (F.when(F.col("entity") == entity, recs) if cases is None
                 else cases.when(F.col("entity") == entity, recs))
    with_recs = parsed.select("*", cases.alias("_recs"))
    body_ok = J.is_object_text(F.col("body"), F.col("_v")) & F.col("_recs").isNotNull()
    accepted = body_ok & F.forall("_recs", lambda x: F.size(x["errors"]) == 0)
    return with_recs.select("*", body_ok.alias("body_ok"), accepted.alias("accepted"))


def validate_records(bulk: DataFrame) -> DataFrame:
    """Every record of every request with its rule codes; a bad body gives one row.

    Both cases come out of one generator, so each body is parsed once.
    """
    checked = _checked_records(bulk)
    per_record = F.transform("_recs", lambda x, i: F.struct(
        i.cast("int").alias("position"), x["errors"].alias("errors")))
    malformed = F.array(F.struct(F.lit(None).cast("int").alias("position"),
                                 F.array(F.lit("malformed_body")).alias("errors")))
    rows = F.when(F.col("body_ok"), per_record).otherwise(malformed)
    return (checked.select("request_id", "entity", F.inline(rows))
                   .select("request_id", "position", "entity",
                           (F.size("errors") == 0).alias("valid"), "errors"))


def accepted_records(bulk: DataFrame, entity: str) -> DataFrame:
    """(request_id, received_at, position, rec) for requests the service takes whole."""
    checked = _checked_records(bulk.where(F.col("entity") == entity))
    return (checked.select("request_id", "received_at",
                           F.posexplode(F.when(F.col("accepted"), F.col("_recs")))
                            .alias("position", "r"))
                   .select("request_id", "received_at",
                           F.col("position").cast("int").alias("position"),
                           F.col("r.rec").alias("rec")))


def refused_requests(bulk: DataFrame, entity: str) -> DataFrame:
    """Requests refused whole, with the number of records that broke a rule."""
    checked = _checked_records(bulk.where(F.col("entity") == entity))
    summary = checked.select(
        "request_id", "received_at", "body_ok", "accepted",
        F.when(F.col("body_ok"), F.size(F.filter("_recs", lambda x: F.size(x["errors"]) > 0)))
         .alias("invalid_records"))
    return keep_rows(summary, ~F.col("accepted"),
                     ["request_id", "received_at", "body_ok", "invalid_records"])


def default_bulk_purchases(bulk: DataFrame) -> DataFrame:
    """Accepted bulk purchases with the bulk path's defaults.

    A missing price becomes 0.0 and a missing time becomes the request's
    arrival time; products and stock are not checked.
    """
    r = F.col("rec")
    return accepted_records(bulk, "purchases").select(
        "request_id", "position",
        J.get_string(r, "product_id").alias("product_id"),
        J.get_long(r, "customer_id").alias("customer_id"),
        J.get_long(r, "seller_id").alias("seller_id"),
        J.get_int(r, "quantity").alias("quantity"),
        F.coalesce(J.get_double(r, "price_at_time"), F.lit(0.0)).alias("price_at_time"),
        F.coalesce(J.get_timestamp(r, "purchased_at"), F.col("received_at")).alias("purchased_at"))


def conform_products(bulk: DataFrame, run_id: str) -> DataFrame:
    """Accepted bulk products in the lake's shape, each with a new product id."""
    r = F.col("rec")
    return accepted_records(bulk, "products").select(
        "request_id", "position",
        ids.uuid_from(run_id, F.lit("product"), F.col("request_id"), F.col("position"))
           .alias("product_id"),
        J.get_string(r, "name").alias("product_name"),
        J.get_string(r, "description").alias("description"),
        J.get_string(r, "category").alias("category"),
        J.get_double(r, "price").alias("price"),
        J.get_int(r, "stock").alias("stock_quantity"),
        "received_at")


def land_bulk_records(bulk: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed purchase rows, quarantined requests) with no validation or defaults."""
    purchases = bulk.where(F.col("entity") == "purchases")
    v = J.parse(F.col("body"))
    parsed = purchases.select("request_id", "received_at", "body", v.alias("_v")).select(
        "request_id", "received_at", "body", J.get_array(F.col("_v"), "purchases").alias("_arr"),
        J.is_object_text(F.col("body"), F.col("_v")).alias("_obj"))
    ok = F.col("_obj") & F.col("_arr").isNotNull()
    quarantined = keep_rows(parsed, ~ok, ["request_id", "received_at", "body"])
    r = F.col("rec")
    rows = (parsed.select("request_id", "received_at",
                          F.posexplode(F.when(ok, F.col("_arr"))).alias("position", "rec"))
              .select("request_id", F.col("position").cast("int").alias("position"),
                      J.get_string(r, "product_id").alias("product_id"),
                      J.get_long(r, "customer_id").alias("customer_id"),
                      J.get_long(r, "seller_id").alias("seller_id"),
                      J.get_int(r, "quantity").alias("quantity"),
                      J.get_double(r, "price_at_time").alias("price_at_time"),
                      J.get_timestamp(r, "purchased_at").alias("purchased_at"),
                      "received_at"))
    return rows, quarantined


def customer_records(bulk: DataFrame) -> DataFrame:
    """Records of accepted customer bulk requests, typed."""
    r = F.col("rec")
    return accepted_records(bulk, "customers").select(
        "request_id", "received_at", "position",
        J.get_string(r, "first_name").alias("first_name"),
        J.get_string(r, "last_name").alias("last_name"),
        J.get_string(r, "email").alias("email"),
        J.get_string(r, "phone").alias("phone"))


def admit_customers(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Admit records whose e-mail is neither stored nor taken by an earlier record.

    ``stored`` holds the current customers.  E-mails compare as exact text.
    The earliest (request_id, position) among the unstored records of an
    address is found with a partial aggregate, so a heavily repeated address
    is combined on the map side.
    """
    taken = stored.select("email").where(F.col("email").isNotNull()).distinct()
    fresh = records.join(taken, "email", "left_anti")
    first = (fresh.groupBy("email")
                  .agg(F.min(F.struct("request_id", "position")).alias("_first"))
                  .select("email", F.col("_first.request_id").alias("_rid"),
                          F.col("_first.position").alias("_pos")))
    judged = records.join(first, "email", "left")
    admitted = ((F.col("_rid") == F.col("request_id")) & (F.col("_pos") == F.col("position")))
    admitted = F.coalesce(admitted, F.lit(False))
    return judged.select(
        "request_id", "position", "email", admitted.alias("admitted"),
        F.when(~admitted, F.concat(F.lit("Email already exists: "), F.col("email")))
         .alias("error"),
        "received_at", "first_name", "last_name", "phone")


def load_summary(admissions: DataFrame) -> DataFrame:
    """Per accepted request: admitted and refused counts and the ordered error texts."""
    errs = F.sort_array(F.collect_list(
        F.when(~F.col("admitted"), F.struct("position", "error"))))
    return (admissions.groupBy("request_id")
            .agg(F.count_if("admitted").cast("int").alias("success_count"),
                 F.count_if(~F.col("admitted")).cast("int").alias("error_count"),
                 errs.alias("_errs"))
            .select("request_id", "success_count", "error_count",
                    F.when(F.col("error_count") > 0, F.transform("_errs", lambda x: x["error"]))
                     .alias("errors")))
