"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilekit.session import work_dir


def checkpointed(rows: DataFrame) -> DataFrame:
    """Computes the rows once and keeps them in the shared folder that ``spark.checkpoint.dir`` names."""
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_dir(rows.sparkSession))
    return rows.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node it can reach, for every node of ``edges`` (a, b).

    Alternates two rewritings that keep the components: every node links its larger neighbours to the
    smallest one it sees, then its smaller neighbours and itself. The edges end up as stars. Minima
    are aggregates and are joined back, so a node with very many neighbours is split like any skewed key.
    """

    def tidy(rows: DataFrame) -> DataFrame:
        """Each edge once, from its larger to its smaller end."""
        ends = rows.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        return ends.where("a != b").distinct()

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = checkpointed(tidy(edges))
    before = state(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = tidy(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))

        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = checkpointed(tidy(links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))))
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
