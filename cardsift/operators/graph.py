"""Connected components and shortest distances on a bipartite graph of members and hubs.

A hub's members are never joined pairwise, so a hub with a million members costs a million edges. Every step is either
a min aggregation, which combines map-side, or a join of checkpointed tables, whose skewed partitions are split by
adaptive query execution. Checkpointing also keeps query plans short and lets the iterations survive executor loss.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsift.operators.lookup import Measured, join_lookup
from cardsift.session import checkpointed, scratch, written

# An occasion with at least this many hubs is stored as a biclique instead of being expanded into all its edges.
CROWD_HUBS = 8
# BFS compacts its finished levels once there are this many, or they hold this fraction of the remaining members.
_MAX_OPEN_LEVELS = 16
_FINISHED_SHARE = 0.25


@dataclass(frozen=True)
class Memberships:
    """A bipartite graph of members and the hubs they belong to.

    ``pairs`` holds distinct (``member``, ``hub``) edges. Large bicliques, where many members share the same many hubs,
    are not fully expanded: ``pairs`` has enough edges to keep each one connected, and ``crowds`` stores its two
    sides, as (``occasion``, ``member``) under ``"member"`` and (``occasion``, ``hub``) under ``"hub"``.
    """

    pairs: DataFrame
    crowds: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_occasions(cls, members_df: DataFrame, hubs_df: DataFrame) -> "Memberships":
        """Link each ``member`` to every ``hub`` with the same ``occasion``. Both inputs may contain duplicates.

        The cost stays linear even if one occasion has most of the members and most of the hubs.
        """
        hubs_df = hubs_df.distinct()
        hub_lists = Measured.of(
            hubs_df.withColumn(
                "place",
                F.row_number().over(Window.partitionBy("occasion").orderBy("hub")),
            )
            .filter(F.col("place") <= CROWD_HUBS)
            .groupBy("occasion")
            .agg(F.collect_list("hub").alias("hubs"))
        )
        edges_df = join_lookup(members_df, hub_lists, ["occasion"], "inner").select(
            "member", F.explode("hubs").alias("hub")
        )
        biclique_keys = Measured.of(
            hub_lists.rows.filter(F.size("hubs") == CROWD_HUBS).select("occasion")
        )
        if not biclique_keys.n_rows:
            return cls(checkpointed(edges_df.distinct()))

        bicliques = {
            side: checkpointed(
                join_lookup(df, biclique_keys, ["occasion"], "inner").distinct()
            )
            for side, df in (("member", members_df), ("hub", hubs_df))
        }
        anchors = Measured.of(
            bicliques["member"].groupBy("occasion").agg(F.min("member").alias("member"))
        )
        anchor_edges_df = join_lookup(
            bicliques["hub"], anchors, ["occasion"], "inner"
        ).select("member", "hub")
        return cls(checkpointed(edges_df.union(anchor_edges_df).distinct()), bicliques)

    def members(self) -> DataFrame:
        """Return the distinct ``member`` values."""
        return self.pairs.select("member").distinct()


def connected_members(memberships: Memberships) -> DataFrame:
    """Return one row per ``member``, labelled with its connected ``component``."""
    anchors = Measured.of(_shared_hubs(memberships.pairs))
    edges_df = join_lookup(memberships.pairs, anchors, ["hub"], "inner").select(
        "member", "anchor"
    )
    return with_components(memberships.members(), "member", edges_df)


def with_components(df: DataFrame, node_col: str, edges_df: DataFrame) -> DataFrame:
    """Label each row with the connected ``component`` of its node, given the two-column edge list ``edges_df``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the neighbour with the
    lowest hash, unless its own is lowest. Each pass removes a constant fraction of the nodes, so the number of passes
    is logarithmic in a chain's length. The first pass compares node ids instead of hashes, which immediately resolves
    every star centred on its lowest node.
    """
    with scratch(df.sparkSession):
        mappings = _contract_graph(edges_df.toDF("a", "b"))
    singletons_df = df.withColumn("component", F.col(node_col))
    if not mappings:
        return singletons_df
    labels = reduce(
        lambda acc, mapping: Measured.of(_relabel(mapping.rows, "into", acc)),
        reversed(mappings),
    )
    return _relabel(singletons_df, "component", labels).select(*singletons_df.columns)


def shortest_distances(memberships: Memberships, sources_df: DataFrame) -> DataFrame:
    """Return each reachable ``member`` with its minimum ``hops`` via hubs and nearest ``source`` (lowest on ties).

    ``sources_df`` must hold distinct members. Runs a multi-source breadth-first search until the frontier is empty.
    The graph is undirected, so only the last two levels can be revisited and need excluding. Finished levels are
    compacted into one table and their edges pruned, so later hops scan only what may still be reached.
    """
    shared_hubs = Measured.of(_shared_hubs(memberships.pairs).select("hub"))
    with scratch(sources_df.sparkSession):
        graph = Memberships(
            written(join_lookup(memberships.pairs, shared_hubs, ["hub"], "inner")),
            memberships.crowds,
        )
        initial_df = sources_df.select(
            "member", F.lit(0).alias("hops"), F.col("member").alias("source")
        )
        return _union_levels(_bfs_levels(graph, Measured.of(initial_df)))


def _contract_graph(edges_df: DataFrame) -> list[Measured]:
    """Contract the graph until no edges remain, returning one ``node`` -> ``into`` mapping per pass."""
    remaining = _deduplicate_edges(edges_df)
    mappings = []
    while remaining.n_rows:
        endpoints = F.explode(F.array("a", "b"))
        neighbours_df = remaining.rows.withColumn("node", endpoints).select(
            "node", endpoints.alias("to")
        )
        representative = (
            F.min_by("to", F.xxhash64("to", F.lit(len(mappings))))
            if mappings
            else F.min("to")
        )
        mappings.append(
            Measured.of(neighbours_df.groupBy("node").agg(representative.alias("into")))
        )
        remaining = _deduplicate_edges(
            _relabel(_relabel(remaining.rows, "a", mappings[-1]), "b", mappings[-1])
        )
    return mappings


def _bfs_levels(graph: Memberships, initial_level: Measured) -> list[Measured]:
    """Run breadth-first search and return tables that together hold every visited member."""
    n_remaining = graph.pairs.agg(F.approx_count_distinct("member")).first()[0]
    min_source = F.min("source").alias("source")
    compacted, levels, recent = [], [initial_level], [initial_level]
    for hops in count(1):
        hubs = Measured.of(
            _propagate_sources(recent[-1], graph, "member", "hub")
            .groupBy("hub")
            .agg(min_source)
        )
        visited_df = _union_levels(recent).unionByName(
            _propagate_sources(hubs, graph, "hub", "member").withColumn(
                "hops", F.lit(hops)
            )
        )
        frontier = Measured.of(
            visited_df.groupBy("member")
            .agg(F.min("hops").alias("hops"), min_source)
            .filter(F.col("hops") == hops)
        )
        if not frontier.n_rows:
            return compacted + levels
        if (
            len(levels) == _MAX_OPEN_LEVELS
            or sum(level.n_rows for level in levels)
            >= _FINISHED_SHARE * n_remaining
            > 0
        ):
            compacted.append(Measured.of(_union_levels(levels)))
            graph = Memberships(
                written(graph.pairs.join(compacted[-1].hinted, "member", "left_anti")),
                graph.crowds,
            )
            levels, n_remaining = [], n_remaining - compacted[-1].n_rows
        levels, recent = [*levels, frontier], [recent[-1], frontier]


def _union_levels(levels: list[Measured]) -> DataFrame:
    return reduce(DataFrame.unionByName, (level.rows for level in levels))


def _propagate_sources(
    frontier: Measured, graph: Memberships, src_col: str, dst_col: str
) -> DataFrame:
    """Propagate each ``source`` from ``frontier`` nodes in ``src_col`` to their neighbours in ``dst_col``."""
    messages_df = graph.pairs.join(frontier.hinted, src_col).select(dst_col, "source")
    if graph.crowds:
        incoming_df = graph.crowds[src_col].join(frontier.hinted, src_col)
        min_sources = Measured.of(
            incoming_df.groupBy("occasion").agg(F.min("source").alias("source"))
        )
        if min_sources.n_rows:
            return messages_df.union(
                graph.crowds[dst_col]
                .join(min_sources.hinted, "occasion")
                .select(dst_col, "source")
            )
    return messages_df


def _shared_hubs(edges_df: DataFrame) -> DataFrame:
    """Return the hubs with more than one member, each with its lowest member as ``anchor``."""
    hubs_df = edges_df.groupBy("hub").agg(
        F.min("member").alias("anchor"), F.count("*").alias("n_members")
    )
    return hubs_df.filter(F.col("n_members") > 1).drop("n_members")


def _deduplicate_edges(edges_df: DataFrame) -> Measured:
    canonical_df = edges_df.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return Measured.of(canonical_df.distinct(), keep=written)


def _relabel(df: DataFrame, column: str, mapping: Measured) -> DataFrame:
    mapping_df = mapping.hinted.select(
        F.col("node").alias(column), F.col("into").alias("_new")
    )
    return (
        df.join(mapping_df, column, "left")
        .withColumn(column, F.coalesce("_new", column))
        .drop("_new")
    )
