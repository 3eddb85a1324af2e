"""Decisions that depend on earlier accepted requests, solved without a serial loop.

A request log is applied one request at a time, and whether a request is
accepted can depend on which earlier requests were accepted (an e-mail is
free only if nobody took it before).  Applying the log row by row would pass
it through one task.  Instead each decision is written as a function of the
accepted set restricted to *earlier* requests and the whole set is iterated
as DataFrame joins until it stops changing.  Because a decision only looks
backwards, the fixed point is unique and equals the sequential result; each
pass fixes at least one more link of every dependency chain, and real chains
are short, so a few passes suffice.  Each pass is written to the run folder
so the plan does not grow with the number of passes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def iterate_to_fixpoint(candidates: DataFrame, key: str, step: Callable[[DataFrame], DataFrame],
                        scratch: str) -> DataFrame:
    """Iterate ``accepted := step(accepted)`` from all candidates until stable.

    ``candidates`` holds the requests that pass every check not depending on
    other requests, keyed by ``key``.  ``step`` maps the current accepted set
    (a DataFrame with ``key``) to the new accepted set, a subset of
    ``candidates``.  Returns the final accepted set.
    """
    spark = candidates.sparkSession
    current = candidates.select(key)
    i = 0
    while True:
        path = f"{scratch}/pass-{i:04d}"
        step(current).select(key).write.mode("overwrite").parquet(path)
        nxt = spark.read.parquet(path)
        differs = (nxt.select(key, F.lit(True).alias("_new"))
                      .join(current.select(key, F.lit(True).alias("_old")), key, "full_outer")
                      .where(F.col("_new").isNull() | F.col("_old").isNull())
                      .limit(1).count())
        if differs == 0:
            return nxt
        current = nxt
        i += 1
