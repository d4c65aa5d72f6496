"""Join-based chain traversal and connected components in a logarithmic number of iterations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
)

from barlab.functions.numbers import zero_if_null
from barlab.sources.scratch import checkpoint


def find_chain_ends(edges: DataFrame) -> DataFrame:
    """Resolve edges ``(node, next)``, at most one per node, to ``(node, end, hops)``.

    Uses pointer jumping, so each iteration doubles the distance covered. A terminating chain has
    unresolved nodes at every distance, so once an iteration resolves none, the remaining nodes all
    lead into cycles. Those nodes are omitted from the result.
    """
    paths = checkpoint(
        edges.select(
            "node",
            col("next").alias("end"),
            lit(1).cast("long").alias("hops"),
            lit(False).alias("finished"),
        )
    )
    is_finished = col("finished")
    active_count = paths.count()
    while active_count:
        next_paths = paths.toDF("end", "next_end", "next_hops", "next_finished")
        extended_paths = (
            paths.filter(~is_finished)
            .join(next_paths, "end", "left")
            .select(
                "node",
                coalesce("next_end", "end").alias("end"),
                (col("hops") + zero_if_null("next_hops")).alias("hops"),
                coalesce("next_finished", lit(True)).alias("finished"),
            )
        )
        paths = checkpoint(
            paths.filter(is_finished).union(extended_paths).hint("rebalance")
        )
        remaining_count = paths.filter(~is_finished).count()
        if remaining_count == active_count:
            break
        active_count = remaining_count
    return paths.filter(is_finished).drop("finished")


def find_connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Map each node of edges ``(node, other)`` to its ``root``, the smallest node in its component.

    Each key value defines a separate graph, and roots themselves are omitted. Implements the
    large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), with joins instead of adjacency lists to avoid skew from high-degree nodes.
    """
    keys = list(keys)
    edges = checkpoint(_orient_edges(edges, keys, "node", "other"))
    while not _is_star_forest(edges, keys):
        min_neighbours = _find_min_neighbours(edges, keys).withColumnRenamed(
            "node", "other"
        )
        large_star = edges.join(min_neighbours, [*keys, "other"], "left")
        large_star = large_star.withColumn("other", coalesce("lowest", "other"))
        edges = _orient_edges(large_star, keys, "node", "other")

        small_star = edges.join(_find_min_neighbours(edges, keys), [*keys, "node"])
        small_star = small_star.withColumn("member", explode(array("node", "other")))
        edges = checkpoint(_orient_edges(small_star, keys, "member", "lowest"))
    return edges.withColumnRenamed("other", "root")


def _orient_edges(edges: DataFrame, keys: list[str], src: str, dst: str) -> DataFrame:
    """Return distinct non-loop edges, directed from the larger ``node`` to the smaller ``other``."""
    endpoints = [greatest(src, dst).alias("node"), least(src, dst).alias("other")]
    return edges.filter(col(src) != col(dst)).select(*keys, *endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Return the smallest neighbour of each ``node``.

    Checkpointed because Spark only splits a skewed join partition if neither side is an aggregate.
    """
    return checkpoint(edges.groupBy(*keys, "node").agg(F.min("other").alias("lowest")))


def _is_star_forest(edges: DataFrame, keys: list[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        *keys, posexplode(array("other", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy(*keys, "end").agg(
        count("*").alias("degree"), F.max("is_larger").alias("is_larger")
    )
    return degrees.filter((col("is_larger") == 1) & (col("degree") > 1)).isEmpty()
