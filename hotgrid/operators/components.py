"""Connected components of an undirected graph held as DataFrames.

The alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) on long node ids:

* large-star: every node u connects each larger neighbour v to m(u), the smallest
  node of u's closed neighbourhood;
* small-star: every node u connects itself and each smaller neighbour to m(u), the
  smallest of them.

Both steps are a group-by and a join over the edge list. Alternating them turns each
component into a star around its smallest node in O(log^2 n) rounds, independent of
the component diameter. Edges are kept once, as (a, b) with a > b. Every step's
edges are checkpointed into the session's shared checkpoint folder, so lineage and
plans stay short and a lost executor costs at most one step. All joins are merge joins:
Spark guesses the size of the edges too low, and would gather them on the driver to
send them to all tasks.

``label_components`` wraps this for nodes of any orderable type: nodes get dense
long ids in their own order (a distributed rank, no single-task sort), so the label
of a component - its smallest id - maps back to its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.operators.ranking import global_rank
from hotgrid.session import shared_dir


def _canonical(e: DataFrame) -> DataFrame:
    """(a, b) with a > b, self loops dropped, duplicates removed."""
    return (
        e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = both.join(m.hint("merge"), "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(out)


def _small_star(e: DataFrame) -> DataFrame:
    # for node a, its smaller neighbours are the b of its edges; m(a) = min b
    m = e.groupBy("a").agg(F.min("b").alias("m"))
    spokes = e.join(m.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    hub = m.select("a", F.col("m").alias("b"))
    return _canonical(spokes.union(hub))


def component_edges(edges: DataFrame) -> DataFrame:
    """Converged star edges (a, root) with a > root for every non-root node."""
    shared_dir(edges.sparkSession)
    e = _canonical(edges.select(F.col("src").cast("long").alias("a"), F.col("dst").cast("long").alias("b")))
    e = e.checkpoint(eager=True)
    while True:
        nxt = _small_star(_large_star(e).checkpoint(eager=True)).checkpoint(eager=True)
        same = nxt.count() == e.count() and nxt.subtract(e).limit(1).count() == 0
        e = nxt
        if same:
            return e


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each long ``node`` with the smallest node of its component: (node, label)."""
    stars = component_edges(edges).groupBy("a").agg(F.min("b").alias("root"))
    return nodes.select("node").join(stars.withColumnRenamed("a", "node").hint("merge"), "node", "left").select(
        "node", F.coalesce("root", "node").alias("label")
    )


def label_components(nodes: DataFrame, edges: DataFrame, order: list[str]) -> DataFrame:
    """Components of nodes identified by the columns ``order`` (any orderable types).

    nodes holds those columns; edges holds them for both ends, prefixed ``src_`` and
    ``dst_``. Returns the node columns plus ``label_<col>`` columns naming the
    smallest node of the component in ``order``.
    """
    cols = list(order)
    ids = global_rank(nodes.select(*cols).distinct(), [F.col(c).asc() for c in cols], "node_id")
    src = ids.select(*[F.col(c).alias(f"src_{c}") for c in cols], F.col("node_id").alias("src"))
    dst = ids.select(*[F.col(c).alias(f"dst_{c}") for c in cols], F.col("node_id").alias("dst"))
    id_edges = edges.join(src.hint("merge"), [f"src_{c}" for c in cols]).join(dst.hint("merge"), [f"dst_{c}" for c in cols]).select("src", "dst")
    labels = connected_components(ids.select(F.col("node_id").alias("node")), id_edges)
    named = ids.select(*[F.col(c).alias(f"label_{c}") for c in cols], F.col("node_id").alias("label"))
    return (
        labels.join(ids.withColumnRenamed("node_id", "node").hint("merge"), "node")
        .join(named.hint("merge"), "label")
        .select(*cols, *[f"label_{c}" for c in cols])
    )
