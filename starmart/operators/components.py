"""Connected components of an undirected graph given as an edge DataFrame.

The alternating large-star / small-star algorithm (Kiveris, Lattanzi,
Mirrokni, Rastogi, Vassilvitskii, "Connected Components in MapReduce and
Beyond", SoCC 2014) turns every component into a star around its smallest
node in O(log^2 n) rounds.  Each round is two grouped minimums and two joins
on the node key; a node with a huge number of neighbours (a seller with a
tenth of all buyers) is handled by partial aggregation and by sending its
minimum to all tasks, never by gathering its neighbours in one place.  Every round's
edges are checkpointed to the shared checkpoint folder, which cuts the
lineage so a lost executor costs one round, not the whole history.

Edges are kept in canonical form ``(a, b)`` with ``a > b``; node order is
Spark's string order, which is code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir


# Keys with more rows than this are joined without a shuffle.
MANY_ROWS = 100_000


def _join_groups(rows: DataFrame, groups: DataFrame, key: str, value: str) -> DataFrame:
    """``rows`` with the ``value`` of their ``key``; ``groups`` has one row per key, with its row count ``n``.

    A shuffle brings all rows of a key to one task.  The keys with many rows are few, so their
    values are sent to every task instead, and only the other rows are shuffled.
    """
    large = F.broadcast(groups.where(F.col("n") > MANY_ROWS).select(key, value))
    small = groups.where(F.col("n") <= MANY_ROWS).select(key, value)
    marked = rows.join(large, key, "left")
    return (marked.where(F.col(value).isNotNull())
            .unionByName(marked.where(F.col(value).isNull()).drop(value).join(small, key)))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than u to the smallest node around u."""
    both = _both_ways(edges)
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"),
                                  F.count(F.lit(1)).alias("n"))
    return (_join_groups(both.where(F.col("v") > F.col("u")), least, "u", "m")
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of those neighbours."""
    lower = _both_ways(edges).where(F.col("v") < F.col("u"))
    least = lower.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    joined = _join_groups(lower, least, "u", "m")
    to_min = joined.where(F.col("v") != F.col("m")).select(F.col("v").alias("a"),
                                                            F.col("m").alias("b"))
    centre = least.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return to_min.unionByName(centre).distinct()


def _same(x: DataFrame, y: DataFrame) -> bool:
    """Whether two distinct edge sets are equal: one full outer join, one count."""
    left = x.withColumn("__x", F.lit(True))
    right = y.withColumn("__y", F.lit(True))
    joined = left.join(right, ["a", "b"], "full_outer")
    return joined.where(F.col("__x").isNull() | F.col("__y").isNull()).isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node on an edge; component = smallest node."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    a, b = F.col(src), F.col(dst)
    current = (edges.where(a.isNotNull() & b.isNotNull() & (a != b))
               .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
               .distinct().checkpoint(eager=True))
    converged = False
    while not converged:
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        converged = _same(nxt, current)
        current = nxt
    leaves = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(centres).groupBy("node").agg(F.min("component").alias("component"))


def with_component_sizes(labels: DataFrame) -> DataFrame:
    """Add the number of nodes of each node's component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")).withColumn("n", F.col("size"))
    return _join_groups(labels, sizes, "component", "size").select("node", "component", "size")
