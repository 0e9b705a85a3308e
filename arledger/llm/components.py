"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arledger.llm.lookup import looked_up, popular
from arledger.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node of `links`, whose
    two first columns are the ends of a link. Null ends are ignored; no links, no rows.

    Every round gives each node its label's own label and then the smallest label among its
    neighbours, so the rounds grow with the logarithm of the longest chain. Labels are
    checkpointed to the shared folder, which also cuts the plan. Labels of large components
    and nodes with very many links are looked up without a shuffle.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    one_way = links.select(a.alias("node"), b.alias("to")).dropna()
    both = one_way.union(one_way.select("to", "node")).distinct().checkpoint()
    hubs = popular(both, "to").checkpoint()
    labels = both.groupBy("node").agg(F.min("to").alias("to")).select("node", F.least("node", "to").alias("label")).checkpoint()
    while True:
        of_label = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        jumped = looked_up(labels, of_label, "label").select("node", F.col("label").alias("old"), F.col("next").alias("label")).checkpoint()
        offers = looked_up(both, jumped.select(F.col("node").alias("to"), "label"), "to", hubs).groupBy("node").agg(F.min("label").alias("offer"))
        labels = jumped.join(offers, "node").select("node", F.least("label", "offer").alias("label"), "old").checkpoint()
        if labels.where("label < old").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.drop("old")
