"""Connected components of records linked through shared keys.

Records are linked when they share the value of any key column.  Instead of
linking them pair by pair, each record is linked to the least record with the
same key value, so a value shared by n records gives n - 1 links.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardspark.operators.links import linked_components


def connected_components(nodes: DataFrame, node_id: str, keys: Sequence[str]) -> DataFrame:
    """Label every node with the least ``node_id`` of its component.

    ``nodes`` holds one row per node with its id and one column per link key;
    a null key links nothing.  Returns (node_id, component).
    """

    def links_by(key: str) -> DataFrame:
        rows = nodes.where(F.col(key).isNotNull()).select(F.col(node_id).alias("a"), F.col(key).alias("key"))
        return rows.join(rows.groupBy("key").agg(F.min("a").alias("b")), "key").where("a != b").select("a", "b")

    found = linked_components(reduce(DataFrame.union, [links_by(k) for k in keys]), "a", "b")
    return nodes.select(F.col(node_id).alias("node")).join(found, "node", "left").select(
        F.col("node").alias(node_id), F.coalesce("component", "node").alias("component")
    )
