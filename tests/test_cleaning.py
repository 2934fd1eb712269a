"""Tests for the transform step and the fact table's validation rules."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from cardsift.cleaning.screening import (
    all_rows_valid,
    validate_transactions,
    validate_messages,
)
from cardsift.cleaning.transform import transform_transactions
from cardsift.errors import RejectedRowsError, SourceError
from cardsift.functions.clock import Period
from cardsift.schema import MESSAGE_SCHEMA
from cardsift.sources.messages import from_kafka
from tests.builders import JUNE_FIRST, feed, make_df, record, values
from tests.compare import collect_rows


def test_transform_normalises_column_names_and_casts_numeric_columns(spark):
    source_schema = "TransactionID double, TransactionDT double, TransactionAmt double, isFraud int, card4 string, `My.Note` string"
    source_df = make_df(
        spark,
        [
            (1.9, 86400.5, 100.555, 1, None, None),
            (2.0, None, float("nan"), 0, "", "kept"),
        ],
        source_schema,
    )
    result_df = transform_transactions(source_df).rows
    assert result_df.dtypes == [
        ("transactionid", "bigint"),
        ("transactiondt", "timestamp"),
        ("transactionamt", "double"),
        ("isfraud", "smallint"),
        ("card4", "string"),
        ("My.Note", "string"),
    ]
    assert collect_rows(result_df) == [
        (1, datetime(2017, 12, 2, 0, 0, 0, 500000), 100.555, 1, "unknown", None),
        (2, None, None, 0, "", "kept"),
    ]


def test_error_lists_all_missing_required_columns(spark):
    with pytest.raises(SourceError, match="TransactionDT, isFraud"):
        transform_transactions(feed(spark, record(1)).drop("transactiondt", "isfraud"))


def test_null_id_or_fraud_flag_is_rejected_and_raises_in_strict_mode(spark):
    source_df = feed(
        spark, record(1), record(2, transactionid=None), record(3, isfraud=None)
    )
    valid_df, rejected_df = transform_transactions(source_df)
    assert (values(valid_df, "record_id"), values(rejected_df, "record_id")) == (
        [1],
        [2, 3],
    )
    with pytest.raises(RejectedRowsError):
        transform_transactions(source_df, strict=True)
    assert transform_transactions(feed(spark, record(1)), strict=True).rows.count() == 1


def test_rejection_reason_is_first_failed_rule(spark):
    overrides_by_reason = {
        "transactionid_null": {"transactionid": None, "card4": "x" * 21},
        "transactiondt_range": {"transactiondt": 2**63 - 1},
        "transactionamt_infinite": {"transactionamt": " -Inf"},
        "transactionamt_overflow": {"transactionamt": "1e999"},
        "card6_length": {"card6": " " * 21},
        None: {"transactionamt": "1e99d", "productcd": "𝔸" * 10},
    }
    source_df = feed(
        spark,
        *(
            record(n, **overrides)
            for n, overrides in enumerate(overrides_by_reason.values())
        ),
    )
    assert [row.reason for row in validate_transactions(source_df).collect()] == list(
        overrides_by_reason
    )


def test_fraud_flag_defaults_to_zero_only_if_column_is_missing(spark):
    source_df = feed(spark, record(1, isfraud=None))
    assert not all_rows_valid(source_df)
    assert all_rows_valid(source_df.drop("isfraud"))
    assert values(
        validate_transactions(source_df.drop("isfraud", "card4")), "isfraud", "card4"
    ) == [(0, None)]


def test_accepted_period_is_configurable(spark):
    july_df = feed(spark, record(1, transactiondt=18316800))
    assert not all_rows_valid(july_df)
    assert all_rows_valid(july_df, Period(date(2018, 7, 1), date(2018, 8, 1)))


def test_payload_must_be_exactly_one_strict_json_object(spark):
    # Synthetic payloads, most of them deliberately malformed.
    valid_json = (
        '{"TransactionID":1,"TransactionDT":5,"isFraud":0,"TransactionAmt":1.005}'
    )
    malformed = [
        None,
        "",
        "null",
        f"[{valid_json}]",
        valid_json * 2,
        f"{valid_json},{valid_json}",
    ]
    malformed += [valid_json + "]", valid_json[:-1], valid_json.replace('"', "'")]
    reasons = {
        valid_json: None,
        valid_json.replace("1.005", "1e400"): "transactionamt_infinite",
        valid_json.replace(":5", ':"5"'): "transactiondt_null",
        valid_json.replace("1.005", "NaN"): "payload_unreadable",
        **dict.fromkeys(malformed, "payload_unreadable"),
    }
    rows = validate_messages(
        make_df(
            spark, [(1, JUNE_FIRST, payload) for payload in reasons], MESSAGE_SCHEMA
        )
    ).collect()
    assert {row.delivered.payload: row.reason for row in rows} == reasons
    assert rows[0].transactionamt == Decimal("1.01")


def test_amount_rounding_is_consistent_across_json_number_json_string_and_text(spark):
    expected = {
        "2.6749999999999998": "2.67",
        "2.675": "2.68",
        "-2.67500000000000001": "-2.68",
        "9999999999.9949999": "9999999999.99",
        "4.99999999999999999e-3": "0.00",
        "12": "12.00",
    }
    template = '{{"TransactionID":1,"TransactionDT":5,"isFraud":0,"TransactionAmt":{}}}'
    message_dfs = [
        validate_messages(
            make_df(
                spark,
                [(1, JUNE_FIRST, template.format(fmt % text)) for text in expected],
                MESSAGE_SCHEMA,
            )
        )
        for fmt in ("%s", '"%s"', '" %s "')
    ]
    for validated_df in (
        *message_dfs,
        validate_transactions(
            feed(spark, *(record(1, transactionamt=text) for text in expected))
        ),
    ):
        assert [
            row.reason or str(row.transactionamt) for row in validated_df.collect()
        ] == list(expected.values())


def test_kafka_message_ids_are_unique_across_partitions(spark):
    records = [
        (b"{}", partition, offset, JUNE_FIRST)
        for partition in range(3)
        for offset in range(3)
    ]
    messages_df = from_kafka(
        make_df(
            spark,
            records,
            "value binary, partition int, offset bigint, timestamp timestamp",
        )
    )
    assert messages_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert len(set(values(messages_df, "message_id"))) == 9
