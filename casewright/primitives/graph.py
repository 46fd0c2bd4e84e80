"""Root finding and connected components for graphs whose node ids are local to a ``scope``.

Both algorithms run to convergence, in a number of passes logarithmic in the longest path. Each
pass is materialized to shared storage, so losing an executor recomputes at most one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewright.sources.scratch import materialize

_JUMPS_PER_PASS = 3


def _jump_pointers(
    pointers: DataFrame, shortcuts: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Run one pointer-jumping step: advance each pointer along its target's shortcut."""
    next_hops = shortcuts.select(
        *scope, F.col("node").alias("root"), F.struct("root", "depth").alias("onward")
    )
    return pointers.join(next_hops, ["root", *scope], "left").select(
        *scope,
        "node",
        F.coalesce("onward.root", "root").alias("root"),
        (F.col("depth") + F.zeroifnull("onward.depth")).alias("depth"),
    )


def find_roots(parents: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node``, given its single ``parent``.

    Both are null for a node on a cycle or leading into one. Only nodes with both a parent and a
    child take part in the passes. Leaves, which are most nodes, are resolved in one final jump.
    """
    pointers = materialize(
        parents.select(
            *scope,
            "node",
            F.col("parent").alias("root"),
            F.lit(1).cast("long").alias("depth"),
        ),
        "parents",
    )
    parent_nodes = pointers.select(*scope, F.col("root").alias("node")).distinct()
    shortcuts = pointers.join(parent_nodes, ["node", *scope], "left_semi")
    max_depth = 1
    while True:
        next_shortcuts = shortcuts
        for _ in range(_JUMPS_PER_PASS):
            next_shortcuts = _jump_pointers(next_shortcuts, shortcuts, scope)
        shortcuts = materialize(next_shortcuts, "shortcuts")
        max_depth *= _JUMPS_PER_PASS + 1
        # A pointer with depth < max_depth has reached its root. A longer path has a node at every
        # depth, so if none is at max_depth - 1, only pointers into cycles remain unresolved.
        if shortcuts.filter(F.col("depth") == max_depth - 1).isEmpty():
            break
    reached_root = F.col("depth") < max_depth
    return _jump_pointers(pointers, shortcuts, scope).withColumns(
        {name: F.when(reached_root, F.col(name)) for name in ("root", "depth")}
    )


def _relabel(
    df: DataFrame, column: str, roots: DataFrame, scope: Sequence[str]
) -> DataFrame:
    root_lookup = roots.select(
        *scope, F.col("node").alias(column), F.col("root").alias("_moved_to")
    )
    joined = df.join(root_lookup, [column, *scope], "left")
    return joined.withColumn(column, F.coalesce("_moved_to", column)).select(df.columns)


def find_connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Each edge connects ``source`` and ``target``. Every iteration links each node to its smallest
    neighbour with a lower id and contracts the resulting trees to their roots, until no edges remain.
    """
    labels = edges.select(
        *scope, F.col("source").alias("node"), F.col("target").alias("root")
    )
    labels = labels.limit(0)
    while True:
        oriented_edges = edges.filter(F.col("source") != F.col("target")).select(
            *scope,
            F.greatest("source", "target").alias("source"),
            F.least("source", "target").alias("target"),
        )
        edges = materialize(oriented_edges.distinct(), "edges")
        if edges.isEmpty():
            return labels
        parents = edges.groupBy(*scope, F.col("source").alias("node")).agg(
            F.min("target").alias("parent")
        )
        roots = find_roots(parents, scope).drop("depth")
        labels = materialize(
            _relabel(labels, "root", roots, scope).unionByName(roots), "labels"
        )
        edges = _relabel(
            _relabel(edges, "source", labels, scope), "target", labels, scope
        )
