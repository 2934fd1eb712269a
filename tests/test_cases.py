"""Tests for deduplicating export rows into one case per key."""

import pytest

from cardsift.models import features
from cardsift.models.features import build_export_cases
from cardsift.operators import versions
from cardsift.schema import KEY
from tests.builders import feed, record, values


def export(spark):
    duplicates = [
        record(1, isfraud=1),
        record(2),
        *(record(3, transactiondt=None, isfraud=flag) for flag in (0, 1)),
    ]
    return feed(
        spark,
        *(record(n) for n in range(500)),
        *duplicates,
        record(4, transactiondt=None)
    )


def test_deduplication_only_processes_rows_with_duplicate_keys(spark, monkeypatch):
    processed_ids = []

    def spy_first_per_key(df, *args):
        processed_ids.extend(values(df, "transactionid"))
        return versions.first_per_key(df, *args)

    monkeypatch.setattr(features, "first_per_key", spy_first_per_key)
    assert build_export_cases(export(spark), period=None).count() == 502
    assert processed_ids == [1, 1, 2, 2, 3, 3]


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_keeps_one_case_per_key_with_max_fraud_flag_regardless_of_bitmap_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr(versions, "_BITMAP_WORDS", words)
    expected = [
        (None, 3, 1),
        (None, 4, 0),
        *((100, n, int(n == 1)) for n in range(500)),
    ]
    assert (
        values(
            build_export_cases(export(spark), period=None), *reversed(KEY), "isfraud"
        )
        == expected
    )


def test_reading_cases_does_not_recompute_deduplication(spark, capsys):
    build_export_cases(export(spark)).filter("transactiondt < 200").explain()
    assert "Aggregate" not in capsys.readouterr().out
