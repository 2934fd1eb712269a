"""Read and parse payment messages, one JSON object each, from a Kafka topic or files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions.numbers import to_double
from cardsift.schema import CORE_HEADERS

_INTEGER_FIELDS = {
    "TransactionID": "bigint",
    "TransactionDT": "bigint",
    "isFraud": "smallint",
}
_PAYLOAD_SCHEMA = ", ".join(
    f"{name} {_INTEGER_FIELDS.get(name, 'string')}" for name in CORE_HEADERS
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_KAFKA_PARTITION_BITS = 16


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse the nine core fields from each ``payload``, setting ``fault`` if it is not exactly one JSON object.

    Fields that are missing or have the wrong type are null. Supports batch and streaming DataFrames.
    """
    # from_json ignores content after the first value. Wrap the payload in an array with a hash-based sentinel that it
    # cannot forge: finding the sentinel as the second element proves in one pass that the whole payload was consumed.
    sentinel = F.xxhash64("payload")
    wrapped_payload = F.concat(
        F.lit("["),
        "payload",
        F.lit(',{"TransactionID":'),
        sentinel.cast("string"),
        F.lit("}]"),
    )
    elements = F.from_json(
        wrapped_payload, f"array<struct<{_PAYLOAD_SCHEMA}>>", _STRICT_JSON
    )
    # Exploding a single-element array keeps Catalyst from inlining from_json into every filter on a parsed field.
    parsed_df = messages_df.withColumn("_json", F.explode(F.array(elements)))

    is_single_object = F.get("_json", 0).isNotNull() & F.get("_json", 1)[
        "TransactionID"
    ].eqNullSafe(sentinel)
    fields = {name.lower(): F.get("_json", 0)[name] for name in CORE_HEADERS}
    fields["transactionamt"] = _amount_text(fields["transactionamt"])
    return parsed_df.withColumns(
        {**fields, "fault": F.when(~is_single_object, "payload_unreadable")}
    ).drop("_json")


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka source records from a single topic to the message schema."""
    return kafka_df.select(
        (F.shiftleft("offset", _KAFKA_PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def stream_topic(spark: SparkSession, brokers: str, topic: str) -> DataFrame:
    """Stream messages from a Kafka topic's earliest offsets. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return from_kafka(spark.readStream.format("kafka").options(**options).load())


def _amount_text(parsed_amount: Column) -> Column:
    """Return the amount as a string that rounds to the same cents as the value in the payload.

    The parser converts JSON numbers through a double. This only matters near a half cent, where the number is reparsed
    as a decimal, and on double overflow, where the parser returns "Infinity" with the quotes included.
    """
    cents = F.abs(to_double(parsed_amount)) * 100
    exact_amount = F.from_json("payload", "TransactionAmt decimal(38,2)", _STRICT_JSON)[
        "TransactionAmt"
    ].cast("string")
    return (
        F.when(
            parsed_amount.isin('"Infinity"', '"-Infinity"'),
            F.btrim(parsed_amount, F.lit('"')),
        )
        .when(F.abs(cents % 1 - 0.5) < 0.01, F.coalesce(exact_amount, parsed_amount))
        .otherwise(parsed_amount)
    )
