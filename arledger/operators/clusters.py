"""Customer ids linked by shared names: connected components by label propagation.

The graph is bipartite: customer ids on one side, normalised names (trimmed,
upper-cased) on the other.  Every id starts labelled with itself; each round
gives every name the smallest label among its ids and every id the smallest
label among its names, until no label changes.  Each round is two joins and
two partial aggregates over the (id, name) pairs, and the labels are
checkpointed to the shared checkpoint folder so the plan does not grow with
the number of rounds.  Each round also replaces an id's label by its label's
label (pointer jumping), so the rounds needed grow with the logarithm of the
longest chain of links, not with the data.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalise_name(c) -> F.Column:
    """Trim leading and trailing white space (Unicode) and upper-case."""
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def name_clusters(customers: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """customer_id, cluster_id (smallest id in its cluster) and cluster_size.

    Runs until no label changes. With ``max_rounds``, more rounds than that are an error.
    """
    ids = customers.select("customer_id").distinct()
    pairs = (customers.select("customer_id", normalise_name(F.col("customer_name")).alias("name"))
             .where(F.col("name").isNotNull()).distinct()).checkpoint(eager=True)
    labels = ids.select("customer_id", F.col("customer_id").alias("label")).checkpoint(eager=True)
    for done in count(1):
        by_name = (pairs.join(labels, "customer_id")
                   .groupBy("name").agg(F.min("label").alias("name_label")))
        offered = (pairs.join(by_name, "name")
                   .groupBy("customer_id").agg(F.min("name_label").alias("offer")))
        stepped = (labels.join(offered, "customer_id", "left")
                   .select("customer_id", F.col("label").alias("old"),
                           F.least("label", F.coalesce("offer", "label")).alias("label")))
        # pointer jumping: an id's label is an id of the same cluster, so its
        # label is too; taking it doubles how far a label travels per round
        via = stepped.select(F.col("customer_id").alias("via"), F.col("label").alias("via_label"))
        updated = (stepped.join(via, stepped.label == via.via, "left")
                   .select("customer_id",
                           F.least("label", F.coalesce("via_label", "label")).alias("label"),
                           "old")
                   .withColumn("changed", F.col("label") < F.col("old"))
                   .checkpoint(eager=True))
        labels = updated.select("customer_id", "label")
        if updated.where("changed").isEmpty():
            break
        if done == max_rounds:
            raise RuntimeError(f"name clusters did not converge in {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("customer_id", F.col("label").alias("cluster_id"),
                                              "cluster_size")
