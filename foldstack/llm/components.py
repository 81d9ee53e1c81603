"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps preserve connectivity and never increase the edge count. Together they reduce each component to a star rooted
at its smallest node, in a number of iterations logarithmic in its size. Each step is a per-node minimum with map-side
partial aggregation, plus a join whose skewed partitions Spark can split, so nodes may have arbitrarily high degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldstack.llm.corpus import with_join_hint
from foldstack.sources.storage import checkpoint

_EDGE_BYTES = 32
_EDGES_PER_TASK = 1_000_000


def _with_min_neighbor(edges: DataFrame, key: str, size: int) -> DataFrame:
    """Add a ``lowest`` column with the minimum of the node in column ``key`` and its neighbors."""
    min_df = edges.groupBy(F.col("node").alias(key)).agg(F.min("root").alias("lowest"))
    return edges.join(with_join_hint(min_df, size), key, "left").withColumn(
        "lowest", F.coalesce("lowest", key)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = edges.selectExpr(
        "inline(array(struct(node, 1 AS leaf), struct(root AS node, 0 AS leaf)))"
    )
    return (
        nodes.groupBy("node")
        .agg(F.expr("max(leaf) = 1 AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two columns, one per endpoint. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    valid_edges = edges.toDF("a", "b").filter("a != b")
    edges = checkpoint(
        valid_edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    n_edges = edges.count()
    size = n_edges * _EDGE_BYTES
    n_partitions = n_edges // _EDGES_PER_TASK + 1
    while not _is_star_forest(edges := edges.coalesce(n_partitions)):
        large_star = _with_min_neighbor(edges, "root", size).selectExpr(
            "node", "lowest AS root"
        )
        small_star = _with_min_neighbor(large_star, "node", size).selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        )
        edges = checkpoint(small_star.distinct())
    return edges
