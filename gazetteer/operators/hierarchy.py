"""Walking the parent links of active address rows.

The hierarchy is an adjacency list: a row's parents are the active rows whose
``aoguid`` equals its ``parentguid``.  Walks are self-joins in rounds: each
round joins the current frontier to known walks or to the links and cuts the
lineage with a reliable checkpoint in the shared folder, so a lost executor
recomputes at most one round.  Only narrow rows are shuffled.  Hot keys (region roots, a very large settlement) are split
by adaptive execution's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazetteer.functions.naming import with_formatted
from gazetteer.operators.loading import active, union_all
from gazetteer.schemas import MAX_DEPTH

NODE_COLUMNS = ["aoguid", "parentguid", "aolevel", "shortname", "offname", "regioncode"]


class HierarchyTooDeep(RuntimeError):
    """A walk went deeper than the allowed depth: the links form a cycle."""


def active_rows(addresses: DataFrame) -> DataFrame:
    """Address rows with livestatus = 1 and actstatus = 1."""
    return addresses.filter(active(F.col("livestatus"), F.col("actstatus")))


def hierarchy_nodes(addresses: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """Active rows narrowed to the walk's columns, each part formatted once."""
    nodes = active_rows(addresses).select(*NODE_COLUMNS)
    if entries is not None:
        nodes = with_formatted(nodes, entries)
    return nodes


def _partitioned(df: DataFrame, key: str) -> DataFrame:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key).checkpoint(eager=True)


def ancestor_closure(nodes: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Every step of every upward walk from the active rows of each object.

    Returns ``seed_aoguid, depth`` and the reached row's columns.  An object
    with k active rows starts k walks, and every branch is kept.  The walk
    stops at a missing or inactive parent and may cross regions.

    Each round continues the longest walks with all known walks of the parent
    they have reached, so their length doubles and few rounds are needed.
    """
    carried = [c for c in nodes.columns if c != "parentguid"]
    known = longest = _partitioned(nodes.select(F.col("aoguid").alias("seed_aoguid"), F.lit(0).alias("depth"), *nodes.columns), "seed_aoguid")
    reach = 0
    while True:
        steps = (longest.select(F.col("seed_aoguid").alias("_seed"), F.col("parentguid").alias("_up"))
                 .join(known, F.col("_up") == F.col("seed_aoguid"))
                 .withColumns({"seed_aoguid": F.col("_seed"), "depth": F.col("depth") + (reach + 1)})
                 .drop("_seed", "_up").checkpoint(eager=True))
        if steps.isEmpty():
            return known.select("seed_aoguid", "depth", *carried)
        reach = 2 * reach + 1
        if reach > max_depth and not steps.filter(F.col("depth") > max_depth).isEmpty():
            raise HierarchyTooDeep(f"a parent chain is longer than {max_depth} links")
        longest = steps.filter(F.col("depth") == reach)
        known = known.unionByName(steps)


def walk_edges(edges: DataFrame, starts: DataFrame, max_depth: int | None = MAX_DEPTH,
               exclude_starts: bool = True) -> DataFrame:
    """Breadth-first walk over ``edges`` (src, dst) from each start.

    ``starts`` has ``start_key`` and ``node``; returns ``start_key, node,
    depth`` with the fewest steps reaching each node.  Each round keeps only
    nodes not reached before (and, with ``exclude_starts``, not the start),
    so the walk ends on any finite graph.  Past ``max_depth`` rounds the job
    fails.
    """
    edges = _partitioned(edges.distinct(), "src")
    seeds = starts.select("start_key", "node").distinct().checkpoint(eager=True)
    frontier = seeds
    reached = []
    depth = 0
    while True:
        step = (frontier.select("start_key", F.col("node").alias("_at"))
                .join(edges, F.col("_at") == edges["src"])
                .select("start_key", F.col("dst").alias("node")).distinct())
        seen = [f.select("start_key", "node") for f in reached]
        if exclude_starts:
            seen.append(seeds)
        if seen:
            step = step.join(union_all(seen), ["start_key", "node"], "left_anti")
        step = step.withColumn("depth", F.lit(depth + 1)).checkpoint(eager=True)
        if step.isEmpty():
            break
        depth += 1
        if max_depth is not None and depth > max_depth:
            raise HierarchyTooDeep(f"a chain is longer than {max_depth} links")
        reached.append(step)
        frontier = step if exclude_starts else step.join(seeds, ["start_key", "node"], "left_anti")
    if not reached:
        return seeds.limit(0).withColumn("depth", F.lit(0))
    return union_all(reached)


def child_edges(nodes: DataFrame) -> DataFrame:
    """Links from an object to each active object directly below it."""
    return nodes.select(F.col("parentguid").alias("src"), F.col("aoguid").alias("dst"))


def parent_edges(nodes: DataFrame) -> DataFrame:
    """Links from an object to each of its active parents."""
    targets = nodes.select(F.col("aoguid").alias("dst")).distinct()
    links = nodes.select(F.col("aoguid").alias("src"), F.col("parentguid").alias("dst"))
    return links.join(targets, "dst", "left_semi").select("src", "dst")


def descendant_walk(nodes: DataFrame, starts: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Distinct active objects below each start with the fewest steps to them.

    ``starts`` has ``start_key`` and ``aoguid``; returns ``start_key, aoguid,
    depth``. Objects reached again are walked again, so a cycle below a start
    goes past ``max_depth`` and fails the job.
    """
    edges = _partitioned(child_edges(nodes).distinct(), "src")
    frontier = starts.select("start_key", F.col("aoguid").alias("node")).distinct()
    reached = []
    for depth in range(1, max_depth + 2):
        frontier = (frontier.join(edges, F.col("node") == F.col("src"))
                    .select("start_key", F.col("dst").alias("node")).distinct().checkpoint(eager=True))
        if frontier.isEmpty():
            break
        if depth > max_depth:
            raise HierarchyTooDeep(f"a chain of children is longer than {max_depth} links")
        reached.append(frontier.withColumn("depth", F.lit(depth)))
    found = union_all(reached) if reached else frontier.withColumn("depth", F.lit(0))
    return found.groupBy("start_key", F.col("node").alias("aoguid")).agg(F.min("depth").alias("depth"))


def shortest_cycles(nodes: DataFrame) -> DataFrame:
    """(aoguid, cycle_length) of objects that lead back to themselves."""
    starts = nodes.select(F.col("aoguid").alias("start_key"), F.col("aoguid").alias("node")).distinct()
    found = walk_edges(parent_edges(nodes), starts, max_depth=None, exclude_starts=False)
    return (found.filter(F.col("start_key") == F.col("node"))
            .groupBy(F.col("start_key").alias("aoguid")).agg(F.min("depth").cast("int").alias("cycle_length")))
