"""Test data builders and helpers. All payments, cards and domains are synthetic."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.functions.clock import EXPORT_ORIGIN, EXPORT_ORIGIN_UNIX
from cardsift.schema import FACT_SCHEMA, FEED_SCHEMA

JUNE_FIRST = datetime(2018, 6, 1, tzinfo=UTC)

_CATEGORIES = {
    "productcd": "G",
    "card4": "velora",
    "card6": "debit",
    "p_emaildomain": "a.test",
    "r_emaildomain": "b.test",
}


def make_df(spark: SparkSession, rows: list, schema: str | StructType) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def record(number: int, **changes) -> dict:
    """Build a valid feed record. Records arrive one minute apart, ordered by ``number``."""
    metadata = {
        "record_id": number,
        "received_at": JUNE_FIRST + timedelta(minutes=number),
    }
    payment = {
        "transactionid": number,
        "isfraud": 0,
        "transactiondt": 100,
        "transactionamt": "10",
        "card1": 1,
    }
    return metadata | payment | _CATEGORIES | changes


def feed(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, list(records), FEED_SCHEMA)


def make_fact(
    number: int, seconds: float = 100, amount: str | int | None = 10, **changes
) -> dict:
    """Build the fact table row that corresponds to :func:`record` with the same ``number``."""
    timestamp = EXPORT_ORIGIN + timedelta(seconds=seconds)
    decimal_amount = None if amount is None else Decimal(amount)
    payment = {
        "transactionid": number,
        "transactiondt": timestamp,
        "transactionamt": decimal_amount,
        "isfraud": 0,
    }
    return payment | _CATEGORIES | changes


def make_facts_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), FACT_SCHEMA)


def generate_facts(spark: SparkSession, duration_seconds: int, every: int) -> DataFrame:
    """Generate payments spaced ``every`` seconds apart, not sorted by time.

    Each id is the payment's time offset in seconds. One payment in 97 is fraudulent.
    """
    return (
        spark.range(0, duration_seconds, every, numPartitions=1)
        .selectExpr(
            "id AS transactionid",
            f"timestamp_seconds({EXPORT_ORIGIN_UNIX} + id) AS transactiondt",
            "id % 2000 AS transactionamt",
            "int(id % 97 = 0) AS isfraud",
        )
        .sortWithinPartitions("transactionamt")
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect a sorted list of values for one column, or of tuples for several."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


class Interruption(RuntimeError):
    """Raised to simulate a killed job."""


def inject_failure_once(
    monkeypatch, target_cls: type, method: str, call: int = 1, after: bool = False
) -> None:
    """Patch ``method`` to fail once on the given ``call`` (1-based), before or ``after`` the original runs."""
    original, calls = getattr(target_cls, method), []

    def failing_method(*args, **kwargs):
        calls.append(None)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Interruption

    monkeypatch.setattr(target_cls, method, failing_method)


def inject_catalog_failure(monkeypatch, number: int) -> None:
    """Patch ``SparkSession.sql`` to fail on the DDL statement with the given ``number`` (1-based)."""
    original, ddl_statements = SparkSession.sql, []

    def failing_sql(spark, statement: str, *args, **kwargs):
        if statement.startswith(("CREATE", "ALTER", "DROP")):
            ddl_statements.append(statement)
            if len(ddl_statements) == number:
                raise Interruption
        return original(spark, statement, *args, **kwargs)

    monkeypatch.setattr(SparkSession, "sql", failing_sql)


def rows_scanned(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows read by its first scan. The plan must have no shuffles."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def tasks_per_stage(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    """Run ``action`` and return the number of completed tasks per stage, excluding skipped stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job).stageIds
    }
    stages = map(tracker.getStageInfo, sorted(stage_ids))
    return [
        stage.numCompletedTasks for stage in stages if stage and stage.numCompletedTasks
    ]


def shuffle_metrics(plan, metric: str) -> list[int]:
    """Return ``metric`` for each shuffle in a JVM plan, upstream first. The plan must have run with AQE disabled."""
    children = plan.children()
    child_metrics = [
        value
        for i in range(children.size())
        for value in shuffle_metrics(children.apply(i), metric)
    ]
    return (
        [*child_metrics, plan.metrics().apply(metric).value()]
        if plan.nodeName() == "Exchange"
        else child_metrics
    )
