"""Stable identifiers.

New product and purchase ids are UUID-shaped text derived from a hash of the
run id and the record's position.  A retried task therefore hands out the
same ids, while a new run (a new ``run_id``) hands out fresh ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F


def new_run_id() -> str:
    return uuid.uuid4().hex


def uuid_from(run_id: str, *parts: Column) -> Column:
    """Version-4-shaped UUID text from SHA-256 of run id and key parts."""
    h = F.sha2(F.concat_ws("\u0001", F.lit(run_id), *[p.cast("string") for p in parts]), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(F.lit("a"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
