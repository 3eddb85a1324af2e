"""Connected components of large edge tables.

Labels start as ids and fall to the smallest neighbour's label; after each
round every label also jumps to its own label, so long chains take few
rounds.  All state is in tables: nothing is gathered on the driver but one
count per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.staging import stage


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``edges (a, b)``; the component is its smallest id.

    Direction, repeats and self-links of edges do not matter; ids without an
    edge are not in the result.
    """
    links = stage(edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
                  .unionByName(edges.select(F.col("b").alias("id"), F.col("a").alias("component")))
                  .distinct(), "links")
    # Each id points at its smallest neighbour or itself.
    state = stage(links.groupBy("id").agg(F.least(F.min("component"), F.col("id")).alias("component")), "components")
    while True:
        label = state.select(F.col("id").alias("_at"), F.col("component").alias("_label"))
        # The smallest label next to an id is offered to the id and to the id's present root.
        near = links.join(label, links["component"] == label["_at"]).groupBy("id").agg(F.min("_label").alias("_near"))
        offers = near.join(state, "id").filter("_near < component")
        offers = (offers.select("id", "_near").unionByName(offers.select(F.col("component").alias("id"), "_near"))
                  .groupBy("id").agg(F.min("_near").alias("_near")))
        hooked = stage(state.join(offers, "id", "left")
                       .select("id", F.least("component", "_near").alias("component"), F.col("_near").isNotNull().alias("_moved")), "components")
        moved = hooked.filter("_moved").limit(1).count()
        if not moved:
            return state
        for _ in range(2):
            label = hooked.select(F.col("id").alias("_at"), F.col("component").alias("_label"))
            hooked = hooked.join(label, hooked["component"] == label["_at"]).select("id", F.col("_label").alias("component"))
        state = stage(hooked, "components")
