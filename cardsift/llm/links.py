"""Cluster near duplicates from their links without materialising the linked pairs.

Exact duplicates are first collapsed into one *node*. For each node in a tile, the task that compares the tile emits
only the number of linked rows and one connected node. This preserves all link counts and connectivity, while a cluster
of a thousand near duplicates produces a thousand rows instead of half a million.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.operators.graph import with_components
from cardsift.operators.lookup import Measured, join_lookup
from cardsift.session import written

LINK_SUMMARY_SCHEMA = "node long, links long, anchor long"


class TileLinks:
    """Accumulates links between ``probes`` and ``members``, tables with a ``node`` and its ``weight`` (row count)."""

    def __init__(self, probes: pa.Table, members: pa.Table):
        self._nodes, self._weights = (
            np.concatenate([members[name].to_numpy(), probes[name].to_numpy()])
            for name in ("node", "weight")
        )
        self._n_members = len(members)
        self._links = np.zeros(len(self._nodes), np.int64)
        self._labels = np.arange(len(self._nodes))

    def add(self, probe: int, members: np.ndarray) -> None:
        """Link a probe to distinct members, all given as row indices. A pair must not be added twice."""
        if not len(members):
            return
        probe += self._n_members
        self._links[probe] += self._weights[members].sum()
        self._links[members] += self._weights[probe]
        labels = self._labels[members]
        self._labels[probe] = labels[0]
        if (labels != labels[0]).any():
            self._labels[np.isin(self._labels, labels)] = labels[0]

    def summary(self) -> pa.Table:
        """Return ``LINK_SUMMARY_SCHEMA`` rows, where ``anchor`` is the minimum connected node within this tile."""
        linked = np.flatnonzero(self._links)
        nodes = self._nodes[linked]
        labels = self._labels[linked]
        min_nodes = np.full(len(self._nodes), np.iinfo(np.int64).max)
        np.minimum.at(min_nodes, labels, nodes)
        return pa.table(
            {"node": nodes, "links": self._links[linked], "anchor": min_nodes[labels]}
        )


def deduplicate_to_nodes(
    df: DataFrame, id_col: str, weight: Column, *group_cols: str
) -> DataFrame:
    """Collapse rows with the same ``digest`` into one ``node`` with their total ``weight`` and minimum id, ``first_id``.

    ``group_cols`` are additional columns that are constant per digest. Node ids are only stable once materialised.
    """
    nodes = df.groupBy("digest", *group_cols).agg(
        F.sum(weight).alias("weight"), F.min(id_col).alias("first_id")
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def compute_clusters(nodes: DataFrame, summaries: DataFrame) -> Measured:
    """Return the per-row ``n_links``, ``component`` and ``component_id`` for each ``digest`` whose rows have a link.

    ``component`` identifies a cluster even when ids are not unique; ``component_id`` is the minimum id in the cluster.
    """
    summaries = written(summaries)
    link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("weight") - 1
    linked = nodes.join(link_counts, "node", "left").select(
        "digest", "node", "first_id", n_links.alias("n_links")
    )
    linked = written(
        with_components(
            linked.filter("n_links > 0"), "node", summaries.select("node", "anchor")
        )
    )
    component_ids = Measured.of(
        linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    return Measured.of(
        join_lookup(
            linked.drop("node", "first_id"), component_ids, ["component"], "inner"
        )
    )


def with_clusters(df: DataFrame, id_col: str, clusters: Measured) -> DataFrame:
    """Add the :func:`compute_clusters` columns to ``df``.

    Rows without links get a null ``component`` and their own id as ``component_id``.
    """
    defaults = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": F.coalesce("component_id", id_col),
    }
    return join_lookup(df, clusters, ["digest"]).withColumns(defaults)
