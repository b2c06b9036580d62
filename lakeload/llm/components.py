"""Connected components of a table of links, in a few joins per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.session import materialize, new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node in ``links`` (``a``, ``b``).

    The root is the smallest node that links reach.  Each round lets a node
    take the smallest root among its neighbours and then that root's own root,
    so long chains shorten by half and more.  Every round is stored in shared
    storage; the loop ends when no root changes.
    """
    work = new_work_dir(links.sparkSession, "components")
    both = materialize(links.select("a", "b").union(links.select("b", "a"))
                       .where(F.col("a") != F.col("b")).distinct(), f"{work}/links")
    roots = materialize(both.groupBy(F.col("a").alias("node"))
                        .agg(F.least("node", F.min("b")).alias("root")), f"{work}/roots-0")
    done, k = False, 0
    while not done:
        k += 1
        near = (both.join(roots, both["b"] == roots["node"]).groupBy("a")
                .agg(F.min("root").alias("near")))
        lower = (roots.join(near, roots["node"] == near["a"])
                 .select("node", "root", F.least("root", "near").alias("lower")))
        above = roots.select(F.col("node").alias("lower"), F.col("root").alias("above"))
        stepped = materialize(lower.join(above, "lower").select(
            "node", F.least("lower", "above").alias("root"),
            (F.least("lower", "above") < F.col("root")).alias("moved")), f"{work}/roots-{k}")
        done = stepped.where("moved").isEmpty()
        roots = stepped.select("node", "root")
    return roots
