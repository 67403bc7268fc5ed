"""Connected components of records linked in pairs.

Every round first joins the larger neighbours of each record to its least
neighbour, then the smaller ones, so that chains shrink by a constant factor
a round and the number of rounds grows with the logarithm of the longest
chain, not with its length.  A record with many links is combined on every
task before the shuffle, and its links are spread by the join.  Each round's
links are checkpointed to cut the lineage.  Joins are by sorting: broadcasts of
many rounds would pile up in the memory of Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Replace the links (hi > lo) of each record by links to the least record
    among itself and its neighbours: those of its larger neighbours, or those
    of its smaller ones and its own."""
    if larger:
        both = links.select(F.col("hi").alias("at"), F.col("lo").alias("to")).union(
            links.select(F.col("lo").alias("at"), F.col("hi").alias("to"))
        )
    else:
        both = links.select(F.col("hi").alias("at"), F.col("lo").alias("to"))
    least = both.groupBy("at").agg(F.min(F.least("at", "to")).alias("least"))
    joined = both.join(least.hint("merge"), "at")
    if larger:
        moved = joined.where("to > at").select(F.col("to").alias("hi"), F.col("least").alias("lo"))
    else:
        moved = joined.select(F.explode(F.array("at", "to")).alias("hi"), F.col("least").alias("lo"))
    return moved.where("hi > lo").distinct()


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every linked record with the least record of its component.

    ``links`` holds one row per link between the records ``a`` and ``b``.
    Links with a null end and links of a record to itself link nothing.
    Returns (node, component) for each record of at least one link.
    """
    links = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    links = links.distinct().checkpoint()
    while True:
        moved = _to_least(_to_least(links, larger=True), larger=False).checkpoint()
        same = moved.count() == links.count() and moved.join(links.hint("merge"), ["hi", "lo"], "left_anti").isEmpty()
        links = moved
        if same:
            break
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        links.select("lo", "lo").distinct()
    )
