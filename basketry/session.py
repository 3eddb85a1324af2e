"""Session settings and shared folders used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_KEY = "basketry.work.dir"


def build_session(master: str | None = None, app_name: str = "basketry",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    On a cluster pass ``master=None`` and let spark-submit decide; the
    settings below only pin what the results depend on (UTC) and turn on
    adaptive execution so shuffles are coalesced and skewed joins split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Dates, hours and ISO texts without an offset are read as UTC, and JSON objects may repeat keys."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A JSON object may repeat a key; its last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs keep tables they write between steps.

    ``basketry.work.dir`` wins, then the cluster's ``spark.checkpoint.dir``,
    then the SQL warehouse folder.  All three are meant to be storage every
    executor can reach.
    """
    for key in (WORK_DIR_KEY, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/basketry"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
