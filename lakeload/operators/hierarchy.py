"""Descendants in a parent relation, at any depth, with cycles allowed.

The closure is computed semi-naively: each round joins only the pairs found
in the previous round with the edge table and keeps the pairs not seen
before.  Rounds are bounded by the depth of the tree; each round's result is
written to a work folder in shared storage (``spark.checkpoint.dir``) so the
plan does not grow with the depth and a lost executor loses no round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.session import materialize, new_work_dir


def descendant_pairs(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """All (ancestor, descendant) pairs; a node is never its own descendant.

    ``nodes`` has one row per node with its ``parent`` (NULL for roots).
    Parents missing from ``nodes`` make their children roots.
    """
    ids = nodes.select(F.col(node).alias("id")).distinct()
    edges = (nodes.where(F.col(parent).isNotNull())
             .select(F.col(parent).alias("ancestor"), F.col(node).alias("descendant"))
             .join(ids.withColumnRenamed("id", "ancestor"), "ancestor", "left_semi")
             .where(F.col("ancestor") != F.col("descendant"))
             .distinct())
    work = new_work_dir(nodes.sparkSession, "closure")
    found = materialize(edges, f"{work}/found-0")
    frontier = found
    for k in count(1):
        step = (frontier.alias("f")
                .join(edges.alias("e"), F.col("f.descendant") == F.col("e.ancestor"))
                .select(F.col("f.ancestor").alias("ancestor"),
                        F.col("e.descendant").alias("descendant"))
                .where(F.col("ancestor") != F.col("descendant"))
                .distinct())
        new = materialize(step.join(found, ["ancestor", "descendant"], "left_anti"),
                          f"{work}/new-{k}")
        if new.isEmpty():
            return found
        found = materialize(found.unionByName(new), f"{work}/found-{k}")
        frontier = new
