"""Distributed lookup of corpus-wide frequencies for each document's words, shingles or windows.

The counts are as large as the corpus, so they cannot be broadcast, and one row per occurrence would be ten times the
size of the text. Documents are therefore hash-partitioned into *buckets* of a few megabytes. Each bucket pre-aggregates
its keys and sends them as packed requests to the *shards* that own their hash ranges. A shard merges its requests and
responds to each bucket in that bucket's key order, so requests need no positions and responses need no keys. The text
is shuffled once, regardless of the number of lookups.

With millions of shards, each request would hold a single key. So, as in a tree aggregation, each sender is limited to
``MAX_FAN_OUT`` ranges: pools of buckets merge their keys for one coarse range and forward them to the finer ranges.
This bounds skew, as even the hottest key adds only a few thousand entries to any task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cardsift.llm.arrays import from_binary, find_runs, to_binary
from cardsift.llm.words import mix
from cardsift.session import get_shuffle_partitions

BUCKET_BYTES = 4 << 20
MAX_FAN_OUT = 8192

_BUCKETS_PER_SHARD = 2
_ROW_OVERHEAD_BYTES = 64
_MAX_HEAVY_ROWS = 10_000
_SKETCH_DEPTH = 3
_COUNTERS_PER_ENTRY = 4

_QUESTIONS = "sender long, shard long, keys binary, counts binary"
_ANSWERS = "sender long, shard long, answers binary"


class SketchTally(NamedTuple):
    """A bucket's count-min sketch in sparse form: a sorted column of its distinct 64-bit hashes and their counts.

    The upper 32 bits of a hash select the shard and the lower 32 bits select its counters. The response is a *level*,
    ``ceil(log2(estimate))``. Estimates are never below the sum of the counts, which are capped at 255, so level 0
    guarantees that a key is unique. About 1% of unique keys are false positives with a higher level.
    """

    keys: np.ndarray
    counts: np.ndarray

    key_type = np.dtype((np.uint64, (1,)))
    shard_key_type = np.dtype(np.uint32)
    count_type = np.uint8

    @classmethod
    def of(cls, hashes: np.ndarray, is_repeated: np.ndarray) -> "SketchTally":
        """Build a tally of ``hashes``, counting those flagged by ``is_repeated`` twice."""
        unique_hashes, offsets = find_runs(
            np.sort(np.concatenate([hashes, hashes[is_repeated]]))
        )
        return cls(unique_hashes[:, None], np.diff(offsets))

    @staticmethod
    def answer(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Merge the buckets' sketches into counters sized to the input and return each key's count-min level."""
        bits = max(len(keys) * _COUNTERS_PER_ENTRY, 2).bit_length()
        counts = counts.astype(np.float32)
        estimates = np.full(len(keys), np.inf, np.float32)
        for row in range(_SKETCH_DEPTH):
            indices = (mix(keys + np.uint64(row << 32)) >> np.uint64(64 - bits)).view(
                np.int64
            )
            # float32 counters are exact up to 16 million and, unlike integers, never wrap around.
            counters = np.zeros(1 << bits, np.float32)
            np.add.at(counters, indices, counts)
            np.minimum(estimates, counters[indices], out=estimates)
        return np.ceil(np.log2(estimates)).astype(np.uint8)

    def levels_of(self, hashes: np.ndarray, responses: np.ndarray) -> np.ndarray:
        """Look up the level of each hash in the ``responses`` to this tally."""
        nonzero_indices = np.flatnonzero(responses)
        match_indices = (
            pc.index_in(pa.array(hashes), pa.array(self.keys[nonzero_indices, 0]))
            .fill_null(-1)
            .to_numpy()
        )
        return np.append(responses[nonzero_indices], np.uint8(0))[match_indices]


class ExactTally(NamedTuple):
    """A bucket's sorted, distinct 128-bit fingerprints and their counts. The response is the corpus-wide count.

    ``places`` maps each occurrence to its index in ``keys``.
    """

    keys: np.ndarray
    counts: np.ndarray
    places: np.ndarray

    key_type = shard_key_type = np.dtype((np.uint64, (2,)))
    count_type = np.int64

    @classmethod
    def of(cls, keys: np.ndarray, weights: np.ndarray) -> "ExactTally":
        """Sum ``weights`` by key, where ``keys`` has one row of 64-bit hashes per occurrence."""
        unique_keys, inverse = _factorize_keys(keys)
        order = np.lexsort(unique_keys.T[::-1])
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        inverse = rank[inverse]
        return cls(
            unique_keys[order], np.bincount(inverse, weights).astype(np.int64), inverse
        )

    @staticmethod
    def answer(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each key's total count across all senders."""
        inverse = _factorize_keys(keys)[1]
        return np.bincount(inverse, counts).astype(np.int64)[inverse]


Tally = SketchTally | ExactTally


class TallyResponses(NamedTuple):
    """Shard responses for one lookup, covering one tally per bucket."""

    rows: DataFrame
    dtype: type


@dataclass(frozen=True)
class Buckets:
    """Bucketed documents. Each of the ``rows`` has a ``text``, a ``bucket`` and the ``copies`` it represents."""

    rows: DataFrame
    n_buckets: int

    @classmethod
    def of(cls, docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> "Buckets":
        """Hash-partition ``docs`` on all hashable columns, so bucket assignment is deterministic on recomputation.

        Duplicate rows that would overflow a bucket are collapsed into a single row before the shuffle.
        """
        hashable_columns = [
            name
            for name, dtype in docs.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        row_hash = F.xxhash64(*hashable_columns)
        sizes = docs.select(
            row_hash.alias("hash"),
            (F.octet_length("text") + _ROW_OVERHEAD_BYTES).alias("bytes"),
        )
        heavy_hitters = sizes.rollup("hash").agg(F.sum("bytes").alias("bytes"))
        heavy_hitters = heavy_hitters.where(
            F.col("hash").isNull() | (F.col("bytes") > bucket_bytes)
        )
        heavy_hitters = dict(
            heavy_hitters.orderBy(F.desc("bytes"), "hash")
            .limit(_MAX_HEAVY_ROWS + 1)
            .collect()
        )
        n_buckets = max(
            ceil(heavy_hitters.pop(None, 0) / bucket_bytes),
            get_shuffle_partitions(docs.sparkSession),
        )

        df = docs.withColumn("copies", F.lit(1).cast("long"))
        if heavy_hitters:
            is_heavy_hitter = row_hash.isin(*heavy_hitters)
            deduplicated_df = (
                docs.where(is_heavy_hitter)
                .groupBy(*docs.columns)
                .agg(F.count("*").alias("copies"))
            )
            df = df.where(~is_heavy_hitter).unionByName(deduplicated_df)
        return cls(
            df.withColumn("bucket", F.pmod(row_hash, F.lit(n_buckets))).repartition(
                "bucket"
            ),
            n_buckets,
        )

    def ask(
        self,
        kind: type[Tally],
        build_tally: Callable[..., Tally],
        *lookups: TallyResponses,
    ) -> TallyResponses:
        """Merge ``build_tally(docs, *prior_responses)`` across buckets. It must not depend on document order."""
        n_shards = ceil(self.n_buckets / _BUCKETS_PER_SHARD)
        depth = max(ceil(log(n_shards, MAX_FAN_OUT)), 1)
        n_ranges = [
            ceil(n_shards ** (1 / depth)) ** level for level in range(1, depth + 1)
        ]

        def build_bucket_requests(docs: pa.Table, *responses: np.ndarray) -> dict:
            return _build_requests(
                kind, docs["bucket"][0].as_py(), build_tally(docs, *responses), n_ranges
            )

        responses_df = _resolve_requests(
            kind, self.apply(build_bucket_requests, _QUESTIONS, *lookups), n_ranges
        )
        # A dedicated exchange lets multiple downstream steps reuse the responses.
        return TallyResponses(responses_df.repartition("sender"), kind.count_type)

    def apply(
        self,
        func: Callable[..., dict],
        schema: str | StructType,
        *lookups: TallyResponses,
    ) -> DataFrame:
        """Return the columns of ``func(docs, *responses)`` for each bucket. Responses are in tally key order."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        arrow_schema = to_arrow_schema(schema)
        dtypes = [lookup.dtype for lookup in lookups]

        def process_bucket(docs: pa.Table, response_table: pa.Table | None) -> pa.Table:
            responses = (
                _reassemble_responses(
                    response_table.filter(pc.equal(response_table["step"], step)), dtype
                )
                for step, dtype in enumerate(dtypes)
            )
            return (
                pa.table(func(docs, *responses))
                .select(arrow_schema.names)
                .cast(arrow_schema)
            )

        if not lookups:
            return self.rows.groupBy("bucket").applyInArrow(
                lambda docs: process_bucket(docs, None), schema
            )
        responses_df = reduce(
            DataFrame.union,
            (
                lookup.rows.withColumn("step", F.lit(step))
                for step, lookup in enumerate(lookups)
            ),
        )
        return (
            self.rows.groupBy("bucket")
            .cogroup(responses_df.groupBy("sender"))
            .applyInArrow(process_bucket, schema)
        )


def _build_requests(
    kind: type[Tally], sender: int, tally: Tally, n_ranges: Sequence[int]
) -> dict:
    """Split a tally into requests by hash range. ``n_ranges`` has the range count for this and each finer level."""
    shards, offsets = find_runs(
        (tally.keys[:, 0] >> np.uint64(32)) * np.uint64(n_ranges[0]) >> np.uint64(32)
    )
    key_type = kind.key_type if n_ranges[1:] else kind.shard_key_type
    return {
        "sender": np.full(len(shards), sender),
        "shard": shards.astype(np.int64),
        "keys": to_binary(tally.keys.astype(key_type.base), offsets),
        "counts": to_binary(
            np.minimum(tally.counts, np.iinfo(kind.count_type).max).astype(
                kind.count_type
            ),
            offsets,
        ),
    }


def _resolve_requests(
    kind: type[Tally], requests_df: DataFrame, n_ranges: Sequence[int]
) -> DataFrame:
    """Return one response row per request row, either directly from the shards or recursively through pools."""

    def unpack_requests(
        requests: pa.Table, key_type: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            from_binary(requests["keys"], key_type)[0],
            from_binary(requests["counts"], kind.count_type)[0],
        )

    def pack_responses(requests: pa.Table, values: np.ndarray) -> pa.Table:
        offsets = from_binary(requests["counts"], kind.count_type)[1]
        return requests.select(["sender", "shard"]).append_column(
            "answers", to_binary(values, offsets)
        )

    def resolve_shard(requests: pa.Table) -> pa.Table:
        return pack_responses(
            requests, kind.answer(*unpack_requests(requests, kind.shard_key_type))
        )

    def forward_requests(requests: pa.Table) -> pa.Table:
        merged = ExactTally.of(*unpack_requests(requests, kind.key_type))
        return pa.table(
            _build_requests(kind, requests["pool"][0].as_py(), merged, n_ranges[1:])
        )

    def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return pack_responses(
            requests,
            _reassemble_responses(responses, kind.count_type)[
                ExactTally.of(*unpack_requests(requests, kind.key_type)).places
            ],
        )

    if not n_ranges[1:]:
        return requests_df.groupBy("shard").applyInArrow(resolve_shard, _ANSWERS)
    fan_out = n_ranges[1] // n_ranges[0]
    pooled_df = requests_df.withColumn(
        "pool", F.expr(f"sender DIV {fan_out}")
    ).repartition("pool", "shard")
    child_responses_df = _resolve_requests(
        kind,
        pooled_df.groupBy("pool", "shard").applyInArrow(forward_requests, _QUESTIONS),
        n_ranges[1:],
    )
    child_responses_df = child_responses_df.withColumn(
        "coarse", F.expr(f"shard DIV {fan_out}")
    )
    return (
        pooled_df.groupBy("pool", "shard")
        .cogroup(child_responses_df.groupBy("sender", "coarse"))
        .applyInArrow(route_responses, _ANSWERS)
    )


def _reassemble_responses(responses: pa.Table, dtype: type) -> np.ndarray:
    """Concatenate one sender's responses in the order of its keys."""
    return from_binary(responses.sort_by("shard")["answers"], dtype)[0]


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of ``keys`` and the index of each input row among them."""
    if not len(keys):
        return keys, np.empty(0, np.int64)
    row_dtype = np.dtype((keys.dtype, keys.shape[1:]))
    values = pa.Array.from_buffers(
        pa.binary(row_dtype.itemsize), len(keys), [None, pa.py_buffer(keys.reshape(-1))]
    )
    encoded = values.dictionary_encode()
    return (
        np.frombuffer(
            encoded.dictionary.buffers()[1], row_dtype, len(encoded.dictionary)
        ),
        encoded.indices.to_numpy(),
    )
