"""Connected components of links between ids, for graphs larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softcluster.llm.narrow import keep, tasks_for


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _all_stars(links: DataFrame) -> bool:
    """Whether every larger end of ``links`` has one link and is no smaller end, so that components can be read off."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("up")), F.struct(F.col("b").alias("id"), F.lit(0).alias("up"))))).select("col.*")
    unfinished = ends.groupBy("id").agg(F.sum("up").alias("n"), F.min("up").alias("low")).where("n > low")
    return unfinished.agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``links`` (a, b) that has a link.

    Alternates two steps until only stars are left: every id hands its larger
    neighbours, then its smaller ones, to the smallest id it knows.  Each is an
    aggregate and a join over the links alone, and their number never grows.
    A component of any size ends as a star around its smallest id, usually in
    one or two turns.  Self-links and nulls are ignored.
    """
    links, most = keep(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a is not null and b is not null and a > b")
        .distinct()
    )
    while not _all_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(tasks_for(most))
        large, _ = keep(
            both.join(_smallest_neighbour(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct(),
            most,
        )
        low = _smallest_neighbour(large)
        links, _ = keep(
            large.join(low, "a")
            .where("b != low")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(low.select("a", F.col("low").alias("b")))
            .coalesce(tasks_for(most))
            .distinct(),
            most,
        )
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return stars.unionByName(roots).coalesce(tasks_for(2 * most))
