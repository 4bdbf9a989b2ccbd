"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contango.session import new_run_dir


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``links`` (a, b); the component is named after its smallest id.

    Alternates large-star and small-star steps, which hang every node under
    the smallest neighbour known so far until only stars remain.  Each step is
    stored before the next one, so lineage stays short and a lost executor
    costs one step at most.  Links with a null end or equal ends are ignored.
    """
    spark = links.sparkSession
    run = new_run_dir(spark, "components")
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.schema("a long, b long").parquet(f"{run}/{name}")

    def star(edges: DataFrame, large: bool) -> DataFrame:
        """Link each node's neighbours (the larger ones, or the smaller ones and itself) to the smallest."""
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        least = least.select("node", F.least("node", "low").alias("low"))
        hung = both.join(least, both["a"] == least["node"])
        if large:
            moved = hung.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
                least.select(F.col("node").alias("a"), F.col("low").alias("b"))
            )
        return moved.where("a > b").distinct()

    def summary(edges: DataFrame) -> tuple:
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(edges, "0")
    before = summary(edges)
    for k in range(1, 200):
        edges = stored(star(star(edges, large=True), large=False), str(k))
        now = summary(edges)
        # The same edges twice in a row mean that only stars are left.
        if now == before:
            break
        before = now
    else:
        raise RuntimeError("the links still change after 199 steps")
    found = edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return found.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
