"""Graph connectivity using iterative joins. Each iteration is materialized to shared storage."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, xxhash64

from ledgerloom.functions.times import epoch_micros
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.temporal import as_of_join
from ledgerloom.sources.scratch import materialize, materialize_with_count

# Most searches converge before this many hops. Any that do not are following a long chain.
HOPS_BEFORE_SHORTCUTS = 24
PASSES_PER_CONTRACTION = 4


def connected_components(memberships: DataFrame) -> DataFrame:
    """Find the connected components of nodes that share a link, directly or transitively.

    Takes rows of ``node`` and ``link``. Returns ``node`` and ``component``, an arbitrary label,
    for each node that shares a link with another.

    In each iteration, every node takes the label of its minimum-rank neighbour, and nodes with the
    same label are contracted into one. Nodes sharing a link are aggregated, never joined pairwise.
    Ranks are random, so a chain shrinks by a constant factor regardless of id order, and the number
    of iterations is logarithmic in its length. Each ranking is used for two iterations, the number
    needed to contract a hub with all its neighbours.
    """
    label_mappings = []
    for iteration in count():
        rank = struct(xxhash64(lit(iteration // 2), "node").alias("draw"), "node")
        links = memberships.groupBy("link").agg(
            F.min(rank).alias("best"),
            (F.min("node") != F.max("node")).alias("is_shared"),
        )
        shared = lookup_join(memberships, links.filter("is_shared"), "link")
        labels = shared.groupBy("node").agg(F.min("best")["node"].alias("label"))
        relabeled, row_count = materialize_with_count(
            lookup_join(shared.select("node", "link"), labels, "node")
        )
        if row_count or not label_mappings:
            label_mappings.append(relabeled.select("node", "label").distinct())
        if not row_count:
            break
        memberships = relabeled.select(col("label").alias("node"), "link").distinct()

    # Later mappings are smaller, so composing them in reverse keeps all but one join small.
    components = label_mappings.pop().toDF("node", "component")
    for mapping in reversed(label_mappings):
        joined = lookup_join(
            mapping, components.toDF("label", "component"), "label", "left"
        )
        components = joined.select(
            "node", coalesce("component", "label").alias("component")
        )
    return components


def find_earliest_arrivals(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the earliest arrival time at each reachable node along time-respecting paths.

    Both ``sources`` and the result have one row per ``node`` with its ``reached_at``. ``edges``
    has ``sender``, ``receiver`` and ``time``; an edge can be traversed only strictly after its
    sender was reached. Each iteration expands only the nodes whose arrival time just improved.
    Edges that can no longer improve any arrival are pruned periodically to reduce later reads.
    """
    hops = materialize(
        edges.selectExpr("sender", "receiver", "time AS leaves", "time AS arrives")
    )
    frontier, frontier_size = materialize_with_count(
        sources.select("node", "reached_at")
    )
    arrival_dfs, iteration = [frontier], 0
    while frontier_size:
        iteration += 1
        if (
            iteration % PASSES_PER_CONTRACTION == 0
            or iteration == HOPS_BEFORE_SHORTCUTS
        ):
            arrival_dfs = [materialize(_min_arrival_per_node(union_all(arrival_dfs)))]
            hops = materialize(_open_hops(hops, arrival_dfs[0], frontier))
        if iteration == HOPS_BEFORE_SHORTCUTS:
            hops = union_all([hops, *_build_shortcut_edges(hops)])
        traversed = lookup_join(
            hops, frontier.toDF("sender", "since"), "sender"
        ).filter("leaves > since")
        candidates = _min_arrival_per_node(
            traversed.selectExpr("receiver AS node", "arrives AS reached_at")
        )
        known = union_all(arrival_dfs).toDF("known_node", "known_at")
        is_dominated = expr("node = known_node AND known_at <= reached_at")
        frontier, frontier_size = materialize_with_count(
            candidates.join(known, is_dominated, "anti")
        )
        arrival_dfs.append(frontier)
    return _min_arrival_per_node(union_all(arrival_dfs))


def _open_hops(hops: DataFrame, known: DataFrame, frontier: DataFrame) -> DataFrame:
    """Keep hops that depart after the earliest frontier time and improve the receiver's arrival."""
    earliest_arrival = frontier.agg(F.min("reached_at")).scalar()
    is_dominated = expr("receiver = node AND reached_at <= arrives")
    return hops.filter(col("leaves") > earliest_arrival).join(
        known, is_dominated, "anti"
    )


def _min_arrival_per_node(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("node").agg(F.min("reached_at").alias("reached_at"))


def _build_shortcut_edges(hops: DataFrame) -> list[DataFrame]:
    """Build shortcut edges spanning 2, 4, 8, ... hops by pointer jumping.

    Each hop is followed by its receiver's next departure. Every shortcut is a real path, so adding
    them does not change the result, and a long chain takes a logarithmic number of iterations.
    """
    hop_cols = ["sender", "receiver", "leaves", "arrives"]
    hops = materialize(hops.distinct())
    # Negate the timestamps so that the as-of join finds the first departure after each arrival.
    connected = as_of_join(
        hops.withColumn("stop", col("receiver")),
        -epoch_micros("arrives") - 1,
        hops.withColumn("stop", col("sender")),
        -epoch_micros("leaves"),
        "stop",
        hop_cols,
    )
    current_hop = struct(*hop_cols)
    paths = materialize(
        connected.select(
            current_hop.alias("start"),
            current_hop.alias("end"),
            col("as_of").alias("onward"),
        )
    )
    shortcuts = []
    while True:
        suffixes = paths.toDF("middle", "end", "onward")
        prefixes = paths.select("start", col("onward").alias("middle"))
        doubled_paths = lookup_join(prefixes, suffixes, "middle").drop("middle")
        paths, path_count = materialize_with_count(doubled_paths)
        if not path_count:
            return shortcuts
        shortcuts.append(
            paths.select("start.sender", "end.receiver", "start.leaves", "end.arrives")
        )
