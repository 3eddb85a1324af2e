"""Tables and Arrow batches shared by the text operators."""

from __future__ import annotations

import ctypes
import inspect
from collections.abc import Callable
from functools import wraps

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import new_run_dir

#: Most bytes and rows of one Arrow batch sent to a Python worker.
BATCH_BYTES, BATCH_ROWS = 8 << 20, 4000


def bounded_batches(spark: SparkSession) -> None:
    """Keep batches of long texts small enough for a Python worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def lean(work: Callable) -> Callable:
    """``work`` on batches or on a group that hands the memory it has freed back to the system when it ends.

    Python workers wait for further tasks, and each would keep the most it ever took.
    """
    def free() -> None:
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # NumPy's arrays; only glibc has it
            trim(0)

    @wraps(work)
    def on_batches(batches):
        yield from work(batches)
        free()

    @wraps(work)
    def on_group(group):
        result = work(group)
        free()
        return result

    return on_batches if inspect.isgeneratorfunction(work) else on_group


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared work folder and read it back.

    The table cuts the lineage: a lost executor costs no recomputation of
    what came before, and later steps may read it any number of times.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, entries: str = "1", most: int = 4_000_000) -> DataFrame:
    """A stored table marked for broadcast if its ``entries`` add up to few enough; else as it is, to be shuffled.

    Joining documents to a small table then leaves their texts where they are.
    """
    total = df.agg(F.expr(f"coalesce(sum({entries}), 0)")).first()[0]
    return F.broadcast(df) if total <= most else df


def groups_for(total: int, each: int) -> int:
    """Number of groups of about ``each`` items; it grows with the input."""
    return max(1, -(-int(total) // each))


def in_training(doc_id: str, modulus: int, held_out: int = 2):
    """Whether a document may be learned from: crc32 of its id as text, modulo ``modulus``, is not ``held_out``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(modulus)) != held_out


def deal(hashes: np.ndarray, groups: int, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """Packed columns by group, ``part``; equal 64-bit hashes get the same group, and empty groups no row."""
    part = ((hashes >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    part = part[order]
    first = np.flatnonzero(np.concatenate([part[:1] >= 0, part[1:] != part[:-1]]))
    last = np.append(first[1:], len(part))
    return pd.DataFrame({"part": part[first], **{name: [x.tobytes() for x in map(values[order].__getitem__, map(slice, first, last))]
                                                 for name, values in columns.items()}})
