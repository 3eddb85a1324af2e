"""Customer records from a SQL text dump, one statement per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The dump's fixed statement: an id in ASCII digits and four single-quoted
# values that contain no quote.  Anything else on a line is skipped.
INSERT_PATTERN = (r"INSERT INTO customers \(customer_id, first_name, last_name, email, "
                  r"created_at\) VALUES \(([0-9]+), '([^']+)', '([^']+)', '([^']+)', "
                  r"'([^']+)'\);")


def parse_customer_dump(lines: DataFrame) -> DataFrame:
    """One record per line holding the statement; values are kept as written."""
    line = F.col("line")
    part = [F.regexp_extract(line, INSERT_PATTERN, i) for i in range(1, 6)]
    return (lines.where(line.rlike(INSERT_PATTERN))
                 .select("line_no",
                         part[0].try_cast("bigint").alias("customer_id"),
                         part[1].alias("first_name"), part[2].alias("last_name"),
                         part[3].alias("email"),
                         F.try_to_date(part[4], "yyyy-MM-dd").alias("created_at")))
