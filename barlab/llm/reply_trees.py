"""Select root-to-leaf paths in reply trees using pointer-doubling self-joins.

Only ids and scores are joined. A tree of depth d takes log2(d) passes, and no pass collects a whole
tree or path in one place, so trees can have any size and shape.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    nanvl,
    struct,
)

from barlab.functions.numbers import zero_if_null
from barlab.scaling.ranking import get_first_per_group, get_top_n_per_group
from barlab.sources.scratch import Hold, stage, staging

NODE_KEY_COLUMNS = ["tree", "message_id"]


def tree_key() -> Column:
    """Wrap ``conv_id`` in a struct to make it a null-safe join key."""
    return struct("conv_id").alias("tree")


def find_top_paths(messages: DataFrame, max_branches: int | None) -> DataFrame:
    """Return each tree's top paths as ``tree``, ``branch``, ``score``, ``depth`` and ``message_id``.

    ``branch`` is the one-based rank by descending mean score, then descending length, then leaf id.
    Up to ``max_branches`` paths are returned per tree, or all of them if it is None.
    """
    edges = messages.select(tree_key(), "message_id", "parent_id", "score").dropna(
        subset="message_id"
    )
    with staging(messages.sparkSession, "trees") as materialize:
        nodes = get_first_per_group(
            edges, NODE_KEY_COLUMNS, ["parent_id", "score"]
        ).select(
            *NODE_KEY_COLUMNS,
            col("parent_id").alias("up"),
            lit(1).cast("long").alias("depth"),
            zero_if_null(nanvl(col("score").cast("double"), lit(0.0))).alias("total"),
        )
        ancestor_tables = _build_ancestor_tables(materialize(nodes), materialize)

        parents = (
            ancestor_tables[0].select("tree", col("up").alias("message_id")).distinct()
        )
        leaves = (
            ancestor_tables[-1]
            .filter(isnull("up"))
            .join(parents, NODE_KEY_COLUMNS, "left_anti")
        )
        leaves = leaves.select(
            *NODE_KEY_COLUMNS, "depth", (col("total") / col("depth")).alias("score")
        )
        sort_order = [desc("score"), desc("depth"), "message_id"]
        paths = get_top_n_per_group(
            leaves,
            ["tree"],
            sort_order,
            2**31 - 1 if max_branches is None else max_branches,
        )
        paths = paths.withColumnRenamed("position", "branch")
        for level in reversed(range(len(ancestor_tables) - 1)):
            paths = _add_ancestors(paths, ancestor_tables[level], 1 << level)
        return stage(paths, "paths")


def _build_ancestor_tables(nodes: DataFrame, materialize: Hold) -> list[DataFrame]:
    """Build binary lifting tables, where table k (from 0) has each node's 2^k-th ancestor as ``up``.

    ``depth`` and ``total`` accumulate the node count and score along the way, and ``up`` is null
    past the root. A valid tree has unresolved nodes at every distance, so once a pass resolves none,
    the remaining nodes can only lead into cycles.
    """
    ancestor_tables = [nodes]
    is_unresolved = isnotnull("up")
    unresolved_count = nodes.filter(is_unresolved).count()
    while unresolved_count:
        ancestors = nodes.toDF("tree", "up", "next_up", "next_depth", "next_total")
        updated_nodes = (
            nodes.filter(is_unresolved)
            .join(ancestors, ["tree", "up"], "left")
            .select(
                *NODE_KEY_COLUMNS,
                col("next_up").alias("up"),
                (col("depth") + zero_if_null("next_depth")).alias("depth"),
                (col("total") + zero_if_null("next_total")).alias("total"),
            )
        )
        nodes = materialize(nodes.filter(~is_unresolved).union(updated_nodes))
        previous_count = unresolved_count
        unresolved_count = nodes.filter(is_unresolved).count()
        if unresolved_count == previous_count:
            break
        ancestor_tables.append(nodes)
    return ancestor_tables


def _add_ancestors(
    paths: DataFrame, ancestor_table: DataFrame, steps: int
) -> DataFrame:
    """For each message in a path, add a row for its ancestor ``steps`` levels up."""
    node = struct("message_id", "depth")
    ancestor = struct(
        col("up").alias("message_id"), (col("depth") - steps).alias("depth")
    )
    joined = paths.join(
        ancestor_table.select(*NODE_KEY_COLUMNS, "up"), NODE_KEY_COLUMNS
    )
    return joined.select(
        "tree", "branch", "score", inline(array(node, ancestor))
    ).filter("depth > 0")
