"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows for which a further task is worth its start and its files.
TASK_ROWS = 50_000


def in_few_tasks(df: DataFrame, rows: int) -> DataFrame:
    """df in no more tasks than so many rows need; tables that shrink from step to step stay cheap to shuffle."""
    return df.coalesce(1 + rows // TASK_ROWS)


def components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of the undirected links (a, b).

    component is one node of each component. In every round each node points to the best
    connected of its neighbours and itself, ties broken at random, and nodes that share a
    target merge. Stars merge at once, chains shrink by a constant factor. Counts and maxima
    are taken before each shuffle, so a node may have very many links. Links with a NULL end
    and links of a node with itself add nothing.
    """
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    labels, turn, nodes = None, 0, 0
    while (size := links.count()) or labels is None:
        links = in_few_tasks(links, size)
        own = links.select("a").union(links.select("b")).distinct()
        ends = links.union(links.select("b", "a")).union(own.selectExpr("a", "a b"))
        degree = ends.groupBy("b").agg(F.count("*").alias("degree"))
        rank = F.struct("degree", F.xxhash64("b", F.lit(turn)), "b")
        best = in_few_tasks(ends.join(in_few_tasks(degree, size), "b"), size).groupBy("a").agg(F.max(rank).getField("b").alias("to"))
        target = in_few_tasks(best, size).checkpoint()
        if labels is None:
            labels, nodes = target.selectExpr("a node", "to component"), size
        else:
            moved = target.withColumnRenamed("a", "component")
            labels = labels.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
            labels = in_few_tasks(labels, nodes).checkpoint()
        moved = in_few_tasks(links.join(target, "a").selectExpr("to x", "b a"), size).join(target, "a").selectExpr("x a", "to b")
        moved = moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        links = in_few_tasks(in_few_tasks(moved, size).distinct(), size).checkpoint()
        turn += 1
    return labels
