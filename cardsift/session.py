"""Spark session setup and helpers for caching, checkpointing and materializing intermediate results."""

import json
import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.errors import TargetError
from cardsift.folders import ManagedFolders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Whole-stage codegen over dozens of columns produces one huge method, which the JVM JIT-compiles late or never.
# Above this bytecode size, Spark generates several small methods instead.
WIDE_ROW_CONF = {"spark.sql.codegen.hugeMethodLimit": "3000"}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# These do not affect results. Among other things, they enable timestamp predicate pushdown and display times in UTC.
SESSION_DEFAULTS = {
    **WIDE_ROW_CONF,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_scratch_folders: ContextVar[ManagedFolders | None] = ContextVar(
    "scratch_folders", default=None
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session; master and resources come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName("cardsift")
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, which is accessible to all executors and survives executor loss.

    It must be configured on a cluster. Only local mode falls back to a temporary directory.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_local_mode(spark):
            raise TargetError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="cardsift-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    shared_folder(rows.sparkSession)
    with configured(rows.sparkSession, WIDE_ROW_CONF):
        return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpointed`, but as Parquet, so Spark gets accurate size statistics.

    A checkpoint retains its plan's size estimate, and a join multiplies the estimates of its inputs.
    In an iterative self-join, the estimate soon has so many digits that query planning takes hours.
    The job's shuffle files are never reused, so Spark cleans them up when it finishes.
    """
    folder = new_folder(rows.sparkSession, "table")
    with configured(rows.sparkSession, WIDE_ROW_CONF | _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(folder)
    if scratch_folders := _scratch_folders.get():
        scratch_folders.record([folder])
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Track the directories that :func:`written` creates in this context and delete them on exit."""
    folders = ManagedFolders()
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        folders.remove_all(spark)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Cached blocks are recomputed if their executor is lost."""
    # By default a cached plan keeps all its shuffle partitions, so writing it would create a small file for each.
    with configured(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few metadata records without starting Python workers."""
    payload = F.lit(json.dumps({"records": list(records)}, default=str))
    parsed = F.from_json(
        payload, f"records array<struct<{schema_ddl}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed["records"]))
