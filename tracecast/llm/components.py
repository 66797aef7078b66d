"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecast.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows of ``node`` and ``root``, the smallest node it is connected to, for all nodes but the roots.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type.  In every round each
    node ties itself and its neighbours to the smallest of them, until only stars are
    left; paths shrink by more than half a round.  Rounds are stored in the shared
    checkpoint folder, so a lost executor costs no more than the current one.
    """
    now, seen = materialize(edges.select("a", "b").where("a <> b").distinct(), "components"), None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = now.union(now.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("_low")).withColumn("_low", F.least("a", "_low"))
        tied = both.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("_low").alias("b"))
        now = materialize(tied.where("a <> b").distinct(), "components")
