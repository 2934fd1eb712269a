"""Tests for deduplicating identity records by transaction. All device data is synthetic."""

from pyspark.sql import functions as F

from cardsift.cleaning.identity import join_identity, deduplicate_identity
from cardsift.session import configured
from tests.builders import make_df, shuffle_metrics, values

IDENTITY_CHECK_SCHEMA = "`my.score` double, transactionid bigint, deviceinfo string, id_02 bigint, devicetype string"


def test_device_strings_are_shuffled_once_without_duplicates(spark):
    n_ids, text_bytes = 50, 2000
    identity_df = make_df(
        spark,
        [(1.0, n, "x" * text_bytes, n, "mobile") for n in range(n_ids)] * 3,
        IDENTITY_CHECK_SCHEMA,
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        deduped_df = deduplicate_identity(identity_df.repartition(2, "id_02"))
        deduped_df.collect()
    shuffle_bytes = shuffle_metrics(
        deduped_df._jdf.queryExecution().executedPlan(), "dataSize"
    )[-1]
    assert n_ids * text_bytes < shuffle_bytes < 1.5 * n_ids * text_bytes


def test_deduplication_keeps_first_device_in_sort_order_with_nulls_and_blanks(spark):
    rows = [
        *(
            (0.0, 1, "a", None, "a"),
            (1.0, 1, "a", 9, "a"),
            (2.0, 1, "z", 8, "z"),
            (2.0, 1, "z", 8, "z"),
        ),
        *(
            (0.0, 2, "a", None, "v"),
            (None, 2, "z", None, ""),
            (1.0, 2, "é", None, None),
        ),
        *((0.0, None, "a", 2, "a"), (1.0, None, "", 1, "b")),
        (None, 3, None, None, None),
    ]
    deduped_df = deduplicate_identity(
        make_df(spark, rows, IDENTITY_CHECK_SCHEMA).repartition(3)
    )
    assert deduped_df.columns == [
        "transactionid",
        "my.score",
        "deviceinfo",
        "id_02",
        "devicetype",
        "source_rows",
    ]
    assert list(map(tuple, deduped_df.orderBy("transactionid").collect())) == [
        (None, 1.0, "unknown", 1, "b", 2),
        (1, 2.0, "z", 8, "z", 4),
        (2, None, "z", None, "unknown", 3),
        (3, None, "unknown", None, "unknown", 1),
    ]
    assert deduplicate_identity(make_df(spark, [], IDENTITY_CHECK_SCHEMA)).count() == 0


def test_row_hash_breaks_ties_for_same_device(spark):
    identity_df = make_df(
        spark,
        [(float(score), n, "a", 1, "b") for n in range(20) for score in range(5)],
        IDENTITY_CHECK_SCHEMA,
    )
    expected_df = identity_df.groupBy("transactionid").agg(
        F.min_by("`my.score`", F.xxhash64("*")).alias("my.score")
    )
    columns = ("transactionid", "`my.score`")
    assert values(deduplicate_identity(identity_df), *columns) == values(
        expected_df, *columns
    )


def test_deduplicated_records_can_be_reused_as_identity_source(spark):
    deduped_df = deduplicate_identity(
        make_df(spark, [(0.5, 1, "a", 7, "b")], IDENTITY_CHECK_SCHEMA)
    )
    payments_df = make_df(spark, [(1,), (1,), (2,), (None,)], "transactionid bigint")
    enriched_df = join_identity(payments_df, deduplicate_identity(deduped_df))
    assert values(enriched_df, "transactionid", "id_02") == [
        (None, None),
        (1, 7),
        (1, 7),
        (2, None),
    ]
