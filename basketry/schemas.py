"""Declared schemas of the landed tables and of the curated shapes.

Every reader passes one of these, so a file that drifts is caught at the
scan instead of being inferred differently per file.
"""

from pyspark.sql import types as T

RAW_PURCHASES = T.StructType([
    T.StructField("purchase_id", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price_at_time", T.DoubleType()),
    T.StructField("purchased_at", T.TimestampType()),
    T.StructField("purchase_date", T.DateType()),
])

PURCHASE_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

PRODUCT_SNAPSHOTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("stock_quantity", T.IntegerType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("image", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CUSTOMER_EXPORTS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("export_year", T.IntegerType()),
    T.StructField("export_month", T.IntegerType()),
])

SELLERS = T.StructType([
    T.StructField("seller_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

CHANGE_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("target_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

CUSTOMER_DUMP = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

BULK_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "raw_purchases": RAW_PURCHASES,
    "purchase_messages": PURCHASE_MESSAGES,
    "product_snapshots": PRODUCT_SNAPSHOTS,
    "customer_exports": CUSTOMER_EXPORTS,
    "sellers": SELLERS,
    "change_requests": CHANGE_REQUESTS,
    "customer_dump": CUSTOMER_DUMP,
    "bulk_requests": BULK_REQUESTS,
}

# Column lists of the curated shapes, in output order.
PURCHASE_COLUMNS = [f.name for f in RAW_PURCHASES.fields]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "price", "stock_quantity"]
PRODUCT_FULL_COLUMNS = ["product_id", "product_name", "description", "category", "price",
                        "stock_quantity", "image", "seller_id"]
CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "phone", "created_at"]
SELLER_COLUMNS = ["seller_id", "name", "email", "phone", "address", "created_at"]
WINDOW_COLUMNS = ["product_category", "window_start", "window_end", "cnt", "total_amount",
                  "total_quantity", "processed_at"]
