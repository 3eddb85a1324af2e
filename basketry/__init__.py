"""basketry: retail purchase analytics on Spark DataFrames.

Customers, sellers, products and purchase events land in a layered Parquet
store (RAW, STAGE, curated tables and marts).  The package cleans and
deduplicates them, applies the service's request log (creates, patches,
replacements, deletes, stock reservations and cancellations), computes the
sales marts and keeps sliding one-hour windows over the purchase stream with
their hourly, weekly and monthly rollups.

Layout:
    sources/    readers for the landed tables, message decoding, dumps, files
    functions/  column helpers: typed JSON access, rules, money, ids, time
    operators/  DataFrame -> DataFrame building blocks
    streaming/  Structured Streaming jobs and their batch replays
    plans/      end-to-end jobs and one entry point per report
"""

__version__ = "0.1.0"


def _ship_python_by_value() -> None:
    """Send this package's executor-side functions with the job.

    The few pandas steps that run on executors are pickled by value, so the
    package does not have to be installed on every node.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_python_by_value()
