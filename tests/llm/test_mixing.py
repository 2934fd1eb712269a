"""Tests for source mixing by Poisson resampling."""

from collections import Counter
from math import exp, lgamma, log

import pytest
from pyspark.sql import functions as F

from cardsift.llm.mixing import mix_sources, poisson_quantile, compute_source_rates
from cardsift.session import configured
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    get_executed_plan,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def skewed(spark):
    source = "CASE WHEN id < 15000 THEN 'web' WHEN id < 19000 THEN 'books' WHEN id < 19998 THEN NULL ELSE 'rare' END"
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('x', 9) AS text", f"{source} AS source"
    )


def test_poisson_quantile_inverts_cdf(spark):
    def compute_expected_quantile(probability: float, mean: float) -> int:
        count, cdf = 0, exp(-mean)
        while cdf < probability:
            count += 1
            cdf += exp(count * log(mean) - mean - lgamma(count + 1))
        return count

    cases = [
        (p, mean)
        for p in (1e-12, 0.01, 0.3, 0.5, 0.9, 1 - 1e-9)
        for mean in (1e-6, 0.2, 1.0, 7.5, 128.0, 700.0)
    ]
    quantiles_df = spark.createDataFrame(cases, "p double, mean double").select(
        poisson_quantile(F.col("p"), F.col("mean"))
    )
    assert [row[0] for row in quantiles_df.collect()] == [
        compute_expected_quantile(*case) for case in cases
    ]


def test_source_shares_match_targets_even_at_high_sampling_rates(skewed):
    mixed_df = mix_sources(
        skewed, {"web": 4, None: 3, "rare": 1, "absent": 9}, epochs=2
    )
    source_counts = dict(mixed_df.groupBy("source").count().collect())
    assert source_counts == pytest.approx(
        {"web": 20_000, None: 15_000, "rare": 5000}, rel=0.05
    )
    assert mixed_df.select("doc_id", "copy").distinct().count() == sum(
        source_counts.values()
    )


def test_copy_counts_follow_poisson_distribution(skewed):
    counts_df = mix_sources(skewed, {"web": 1}, epochs=1.5).groupBy("doc_id").count()
    histogram = Counter(row["count"] for row in counts_df.collect())
    for count in range(1, 6):
        assert histogram[count] / 15_000 == pytest.approx(
            exp(count * log(2) - 2 - lgamma(count + 1)), abs=0.012
        )


def test_default_shares_are_proportional_to_square_root_of_source_size(skewed):
    shares = {row.source: row.share for row in compute_source_rates(skewed).collect()}
    assert sum(shares.values()) == pytest.approx(1)
    assert shares["web"] / shares["books"] == pytest.approx((15 / 4) ** 0.5)


def test_output_order_is_random_and_depends_only_on_seed(skewed):
    def collect_mixed_ids(docs, seed=0) -> list[int]:
        return mix_sources(docs, seed=seed).toArrow()["doc_id"].to_pylist()

    ids = collect_mixed_ids(skewed)
    assert (
        ids
        == collect_mixed_ids(skewed.repartition(5))
        != collect_mixed_ids(skewed, seed=1)
    )
    web_shares = [
        sum(doc_id < 15_000 for doc_id in sample) / 3000
        for sample in (ids[:3000], ids[-3000:])
    ]
    assert web_shares[0] == pytest.approx(web_shares[1], abs=0.05)
    assert sum(a == b for a, b in zip(ids, ids[1:])) < 20


def test_sort_spreads_hot_key_across_partitions(spark):
    docs = spark.range(0, 8000, 1, 16).selectExpr(
        "id * (id % 2) AS doc_id", "'x' AS text", "'web' AS source"
    )
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        rows = (
            mix_sources(docs, epochs=3)
            .select("doc_id", "shuffle_key", F.spark_partition_id())
            .collect()
        )
    ids, shuffle_keys, partition_ids = zip(*rows)
    assert ids.count(0) >= 4000 and list(shuffle_keys) == sorted(shuffle_keys)
    assert max(Counter(partition_ids).values()) < 2.5 * len(rows) / 32


def test_preserves_edge_case_rows_and_clashing_columns_without_python_udfs(spark):
    rows = [
        (None, None, None, None),
        *((doc_id, text, None, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (3, "x", None, "a"),
    ]
    mixed_df = mix_sources(with_clashing_columns(documents(spark, rows)), epochs=40)
    assert {(row.doc_id, row.text, row.source) for row in mixed_df.collect()} == {
        (r[0], r[1], r[3]) for r in rows
    }
    assert_clashing_columns_preserved(mixed_df)
    assert not any(
        operator in get_executed_plan(mixed_df)
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_empty_input_or_weights_return_no_rows_and_negative_weights_raise(
    spark, skewed
):
    assert mix_sources(documents(spark, [])).collect() == []
    assert mix_sources(skewed, {}).collect() == []
    with pytest.raises(ValueError):
        mix_sources(skewed, {"web": -1})
