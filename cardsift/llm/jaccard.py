"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

The join is size-aware (Deng, Tao and Li, 2018). *Small* sets enumerate the shingle pairs in their prefix and match on
those, which avoids the long posting lists of common shingles. *Large* sets would produce too many pairs, so they scan
the posting lists of single shingles instead. The size boundary between the two is chosen to minimise total cost.

Sets are stored in bounded-size blocks, with similar sets mostly co-located, and posting lists reference blocks. A set
probes each candidate block once and its exact overlaps are computed there, so candidate pairs are never materialised.
A large cluster of near duplicates is spread over roughly as many blocks and tasks as its size requires.

Counting every link within such a cluster is quadratic. Deduplication only needs cluster membership, so it first
connects the cluster with one probe per set, then skips the probes that could only confirm existing connections.
"""

from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.llm.columns import AliasedTable, repeat_rows, sanitized_text
from cardsift.llm.links import compute_clusters, deduplicate_to_nodes, with_clusters
from cardsift.llm.set_blocks import SetBlocks
from cardsift.llm.shingles import build_shingle_sets
from cardsift.llm.tallies import BUCKET_BYTES
from cardsift.operators.graph import with_components
from cardsift.operators.lookup import Measured, join_lookup
from cardsift.session import scratch, written

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BLOCK_SHINGLES = 250_000

# A posting list that spans more blocks than this may indicate a large cluster of near duplicates.
_LONG_LIST_BLOCKS = 8
_SIZE_CLASSES_PER_DOUBLING = 8


def jaccard_join(
    docs: DataFrame,
    threshold: float = MIN_SIMILARITY,
    width: int = SHINGLE_WORDS,
    *,
    boundary: int | None = None,
    block_shingles: int = BLOCK_SHINGLES,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    Text is split on ASCII whitespace and A to Z are lowercased. A text's shingle set holds its distinct sequences of
    ``width`` consecutive words, or a single shingle if the text is shorter. Null or blank text has an empty set and no
    links. Two rows, including duplicate rows, are linked if their similarity is at least ``threshold``, compared using
    integer arithmetic. ``component_id`` is the minimum id in the row's connected component, including the row itself;
    null ids are ignored.

    ``boundary`` is the largest set size treated as small, chosen by estimated cost by default. Like the block and
    bucket sizes, it affects performance but never the result.
    """
    sets, clusters = _cluster_documents(
        docs, threshold, width, boundary, block_shingles, bucket_bytes, all_links=True
    )
    rows = with_clusters(
        sets.select("doc_id", "n_shingles", "copies", "digest"), "doc_id", clusters
    )
    return repeat_rows(
        rows.select("doc_id", "n_shingles", "component_id", "n_links", "copies"),
        "copies",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = MIN_SIMILARITY,
    width: int = SHINGLE_WORDS,
    *,
    boundary: int | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the lowest id in each :func:`jaccard_join` component, breaking ties by the lowest text."""
    sets, clusters = _cluster_documents(
        docs, threshold, width, boundary, block_shingles, BUCKET_BYTES, all_links=False
    )
    linked = join_lookup(
        sets.dropna(subset="digest"), clusters, ["digest"], "inner"
    ).select(
        F.struct("doc_id", "text_hash").alias("key"),
        "component",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("is_first"),
    )
    aliased = AliasedTable(docs)
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitized_text()).alias("text_hash"),
    )
    rows = join_lookup(
        aliased.rows(key=join_key), Measured.of(linked.distinct()), ["key"]
    )

    row_number = F.row_number().over(
        Window.partitionBy("component").orderBy(aliased.column("text"))
    )
    representatives = (
        rows.filter("is_first").withColumn("place", row_number).filter("place = 1")
    )
    return aliased.restored(
        rows.filter(F.col("component").isNull()).union(representatives.drop("place"))
    )


def find_cheapest_boundary(costs: list[tuple[int, float, float]]) -> int:
    """Return the size boundary with the lowest total cost, given (size, enumeration cost, scan cost) sorted by size."""
    savings = accumulate(
        scan_cost - enumeration_cost for _, enumeration_cost, scan_cost in costs
    )
    return max([(0, 0), *zip(savings, (size for size, _, _ in costs))])[1]


def _cluster_documents(
    docs: DataFrame,
    threshold: float,
    width: int,
    boundary: int | None,
    block_shingles: int,
    bucket_bytes: int,
    all_links: bool,
) -> tuple[DataFrame, Measured]:
    """Return the shingle sets and their exact clusters. ``n_links`` is only accurate when ``all_links`` is set."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs at least one word"
        )
    share = Fraction(threshold).limit_denominator(10**6)
    sets = written(build_shingle_sets(docs, width, share, bucket_bytes))
    with scratch(docs.sparkSession):
        group_cols = (
            "n_shingles",
            "n_shared",
            "shared",
            "prefix",
            "list_length",
            "home",
        )
        nodes = written(
            deduplicate_to_nodes(
                sets.dropna(subset="digest"), "doc_id", F.col("copies"), *group_cols
            )
        )
        blocks = SetBlocks.of(nodes, F.col("home"), block_shingles)
        boundary = (
            _estimate_size_boundary(nodes, blocks.n_slots)
            if boundary is None
            else boundary
        )
        find_links = _find_all_links if all_links else _find_spanning_links
        return sets, compute_clusters(nodes, find_links(blocks, share, boundary))


def _find_all_links(blocks: SetBlocks, share: Fraction, boundary: int) -> DataFrame:
    return blocks.links(
        _find_candidate_blocks(
            *_build_signatures(blocks.members, share, boundary), share
        ),
        share,
    )


def _find_spanning_links(
    blocks: SetBlocks, share: Fraction, boundary: int
) -> DataFrame:
    """Find a subset of links that yields the same connected components as the full set.

    In the first pass, each set that would scan a long posting list probes only the block with the most entries in its
    longest list. Members of a cluster are connected through that block.
    """
    postings, probes = _build_signatures(blocks.members, share, boundary)
    densest = F.max_by("block", F.struct("count", "block")).alias("block")
    lists = (
        postings.groupBy("signature", "block")
        .count()
        .groupBy("signature")
        .agg(densest, F.count("*").alias("span"))
    )
    long_lists = Measured.of(
        lists.filter(F.col("span") > _LONG_LIST_BLOCKS), keep=written
    )
    if not long_lists.n_rows:
        return _find_all_links(blocks, share, boundary)

    scans = join_lookup(probes, long_lists, ["signature"], "inner")
    candidates = scans.groupBy("node", "volume").agg(
        F.max_by("block", F.struct("span", "signature")).alias("block")
    )
    initial_links = written(blocks.links(candidates, share, both_ways=True))
    edges = initial_links.select("node", "anchor")
    components = Measured.of(
        with_components(edges.select("node").distinct(), "node", edges)
    )
    long_postings = join_lookup(
        postings.select("signature", "node"), long_lists, ["signature"], "inner"
    )
    return initial_links.union(
        _find_cross_component_links(components, long_postings, blocks, share, boundary)
    )


def _find_cross_component_links(
    components: Measured,
    long_postings: DataFrame,
    blocks: SetBlocks,
    share: Fraction,
    boundary: int,
) -> DataFrame:
    """Find all links, skipping some between nodes that already share a ``component`` in ``components``.

    ``long_postings`` holds the entries of the long posting lists. The *owner* of each list is the component with the
    most entries in it. The owner's sets scan a separate list of only the *non-owner* entries instead, and those
    non-owner sets are reassigned to blocks so that they are co-located.
    """
    long_postings = join_lookup(long_postings, components, ["node"])
    component_counts = (
        long_postings.dropna(subset="component")
        .groupBy("signature", "component")
        .count()
    )
    owner = F.max_by("component", F.struct("count", "component")).alias("owner")
    owners = Measured.of(component_counts.groupBy("signature").agg(owner))
    is_non_owner = F.col("owner").isNotNull() & ~F.col("component").eqNullSafe(
        F.col("owner")
    )
    non_owners = join_lookup(long_postings, owners, ["signature"], "inner").filter(
        is_non_owner
    )
    non_owners = Measured.of(
        non_owners.groupBy("node").agg(F.min("owner").alias("beside"))
    )
    reassigned = join_lookup(blocks.members, non_owners, ["node"])
    blocks = SetBlocks.of(reassigned, F.coalesce("beside", "home"), blocks.capacity)

    postings, probes = (
        join_lookup(join_lookup(df, components, ["node"]), owners, ["signature"])
        for df in _build_signatures(blocks.members, share, boundary)
    )
    full_list_key = F.col("signature")
    non_owner_key = F.xxhash64("signature")
    index_keys = F.when(is_non_owner, F.array(full_list_key, non_owner_key)).otherwise(
        F.array(full_list_key)
    )
    probe_key = F.when(F.col("component") == F.col("owner"), non_owner_key).otherwise(
        full_list_key
    )
    postings = postings.withColumn("signature", F.explode(index_keys))
    probes = probes.withColumn("signature", probe_key)
    return blocks.links(_find_candidate_blocks(postings, probes, share), share)


def _estimate_size_boundary(nodes: DataFrame, n_blocks: int) -> int:
    """Choose the size boundary by comparing the cost of enumerating pairs with that of scanning posting lists."""
    prefix_length = F.size("prefix").cast("double")
    costs = nodes.groupBy(
        F.floor(F.log2("n_shingles") * _SIZE_CLASSES_PER_DOUBLING)
    ).agg(
        F.max("n_shingles").alias("size"),
        F.sum(prefix_length * (prefix_length - 1) / 2).alias("enumerating"),
        F.sum((prefix_length - 1) * F.least("list_length", F.lit(n_blocks + 1))).alias(
            "scanning"
        ),
    )
    return find_cheapest_boundary(
        sorted(costs.select("size", "enumerating", "scanning").collect())
    )


def _build_signatures(
    members: DataFrame, share: Fraction, boundary: int
) -> tuple[DataFrame, DataFrame]:
    """Build the inverted index postings and probes for each set. A ``signature`` is a shingle or a shingle pair.

    The first shingles that two similar sets have in common fall within both prefixes. The indexed set is the smaller
    one, so a larger fraction of it must overlap and a shorter prefix is enough for its postings.
    """
    size = F.col("n_shingles")

    def min_overlap(ratio: Fraction) -> Column:
        return F.floor(
            (size * ratio.numerator + (ratio.denominator - 1)) / ratio.denominator
        )

    def get_prefix(ratio: Fraction, subset_size: int = 1) -> Column:
        return F.slice(
            "prefix",
            1,
            F.greatest(
                F.col("n_shared") - min_overlap(ratio) + subset_size, F.lit(0)
            ).cast("int"),
        )

    def hash_pairs(ratio: Fraction) -> Column:
        def pair_with_preceding(second: Column, index: Column) -> Column:
            return F.transform(
                F.slice("prefix", 1, index), lambda first: F.xxhash64(first, second)
            )

        return F.flatten(F.transform(get_prefix(ratio, 2), pair_with_preceding))

    is_small = size <= boundary
    index_ratio = 2 * share / (1 + share)
    index_keys = F.when(
        is_small, F.concat(get_prefix(index_ratio), hash_pairs(index_ratio))
    ).otherwise(get_prefix(index_ratio))
    probe_keys = F.when(
        is_small & (min_overlap(share) >= 2), hash_pairs(share)
    ).otherwise(get_prefix(share))

    postings = members.select(
        F.explode(index_keys).alias("signature"), "block", "node", "n_shingles"
    )
    return postings, members.select(
        F.explode(probe_keys).alias("signature"), "node", "n_shingles", "volume"
    )


def _find_candidate_blocks(
    postings: DataFrame, probes: DataFrame, share: Fraction
) -> DataFrame:
    """Pair each ``node`` with every ``block`` that may hold a similar set preceding it in (size, node) order.

    Near duplicates share many signatures whose posting lists reference the same blocks. These lists are merged into
    one *route*, which a set probes once no matter how many of its signatures map to it. A hash collision between two
    routes only causes extra blocks to be probed.
    """
    size = F.col("n_shingles")
    bounds = (
        F.min("smallest").alias("smallest"),
        F.max("largest").alias("largest"),
        F.min("first").alias("first"),
    )
    has_earlier = (F.col("smallest") < size) | (
        (F.col("smallest") == size) & (F.col("first") < F.col("node"))
    )
    may_link = has_earlier & (
        F.col("largest") * share.denominator >= size * share.numerator
    )

    postings = postings.withColumns(
        {"smallest": size, "largest": size, "first": F.col("node")}
    )
    lists = written(postings.groupBy("signature", "block").agg(*bounds))
    stats = written(
        lists.groupBy("signature").agg(
            F.bit_xor(F.xxhash64("block")).alias("route"), *bounds
        )
    )
    routes = (
        lists.join(stats.select("signature", "route"), "signature")
        .groupBy("route", "block")
        .agg(*bounds)
    )
    matched = (
        probes.join(stats, "signature")
        .filter(may_link)
        .select("route", "node", "n_shingles", "volume")
        .distinct()
    )
    return (
        matched.join(routes, "route")
        .filter(may_link)
        .select("node", "block", "volume")
        .distinct()
    )
