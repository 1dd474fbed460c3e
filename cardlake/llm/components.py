"""Connected components of a graph given as a table of links.

Alternates the large-star and small-star steps: each step points nodes at
the smallest neighbour known so far, until every component is one star
around its smallest node.  Every step is an aggregation with partial sums
and a join whose inputs are both read from storage, so adaptive execution
can split a node that has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.sources.sinks import saved


def _state(links: DataFrame) -> tuple:
    """Number of links and an order-independent checksum, to see when nothing changes."""
    mixed = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(mixed)).first())


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """Rows ``(node, root)`` for every node that has a link to another node.

    ``root`` is the smallest node of the component; a root is listed with
    itself.  Links from a node to itself, repeated links and links with a
    null end are ignored.
    """
    links = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    )
    links = saved(links.distinct(), "links")
    state = _state(links)
    while state[0]:
        smallest = saved(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")), "smallest")
        links = saved(
            links.join(smallest, F.col("low") == F.col("node"), "left")
            .select("high", F.coalesce("least", "low").alias("low"))
            .distinct(),
            "links",
        )
        smallest = saved(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")), "smallest")
        others = (
            links.join(smallest, F.col("high") == F.col("node"))
            .where(F.col("low") != F.col("least"))
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
        )
        links = saved(others.union(smallest.select("node", "least")).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select("low").distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        roots.select(F.col("low"), F.col("low"))
    )
