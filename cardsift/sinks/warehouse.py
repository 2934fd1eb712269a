"""Parquet tables in the Spark catalog with atomic writes.

Each write goes to its own directory, a *segment*, which stays *staged* while the job can still validate or discard it.
A table *version* is an external table that registers segment directories as its partitions, and the table name itself
is a view over the live version. A single catalog statement commits a write:

- an append is registered with the live version by one ``ALTER TABLE``;
- an overwrite is registered with a new version, along with all retained data, and one ``ALTER VIEW`` switches to it.

Data files are immutable, so concurrent readers are unaffected, and earlier versions stay
readable until :mod:`cardsift.plans.retention` expires them.
"""

import dataclasses
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from enum import StrEnum
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardsift.errors import TargetError
from cardsift.folders import ManagedFolders, ensure_folder, list_subfolders
from cardsift.functions.text import quoted_name
from cardsift.operators.lookup import prune_to_batch_keys
from cardsift.session import WIDE_ROW_CONF, configured, shared_folder

_SEGMENT = "load_segment"
# A patch supersedes matching rows in segments whose names sort before its own: all loads and lower-numbered patches.
_LOAD, _PATCH = "load", "patch"
_WRITE_CONF = {
    **WIDE_ROW_CONF,
    # Parquet stores no statistics for timestamps in Spark's default format (INT96).
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Force a bucketed scan even when rows are only copied; otherwise each file would be rewritten separately.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


class Mode(StrEnum):
    """Behavior of a load when the target table already exists."""

    REPLACE = "replace"
    APPEND = "append"
    FAIL = "fail"


class Buckets(NamedTuple):
    """Hash bucketing spec for each partition, which lets joins on ``key`` avoid shuffling the table."""

    number: int
    key: tuple[str, ...]


class PartitionSegment(NamedTuple):
    """One partition directory within a segment. ``path`` is relative to the table location."""

    path: str

    @property
    def keys(self) -> dict[str, str]:
        return {
            name: unquote(value)
            for name, _, value in (
                level.partition("=") for level in self.path.split("/")
            )
        }

    @property
    def segment(self) -> str:
        return self.keys[_SEGMENT]

    @property
    def partition(self) -> str | None:
        return next(
            (value for name, value in self.keys.items() if name != _SEGMENT), None
        )

    @property
    def is_patch(self) -> bool:
        return self.segment.startswith(_PATCH)


@dataclass(frozen=True)
class StagedWrite:
    """Data that is fully written but not yet visible to readers."""

    folder: str
    parts: list[PartitionSegment]
    columns: dict[str, str]
    n_rows: int


@dataclass(frozen=True)
class TableVersion:
    """A version of a table, backed by its own catalog table."""

    spark: SparkSession
    table_name: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.table_name}__v{self.number}"

    def parts(self) -> list[PartitionSegment]:
        """List the partition segments registered with this version."""
        return sorted(
            PartitionSegment(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        )

    def stored(self) -> DataFrame:
        """Read all physical rows, including those superseded by a patch."""
        return self.spark.table(self.name).drop(_SEGMENT)

    def properties(self) -> dict[str, str]:
        """Return the table properties, including ``published_on`` and, once files may be deleted, ``expired``."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def add(self, parts: Sequence[PartitionSegment]) -> None:
        """Register ``parts`` in a single catalog call."""
        if parts:
            specs = (
                ", ".join(
                    f"{name} = {_sql_string_literal(value)}"
                    for name, value in part.keys.items()
                )
                for part in parts
            )
            with configured(
                self.spark, {"spark.sql.addPartitionInBatch.size": str(len(parts))}
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD "
                    + " ".join(f"PARTITION ({spec})" for spec in specs)
                )

    def expire(self) -> None:
        """Mark this version as expired, excluding it from the table's readable versions."""
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES (expired = 'true')")

    def forget(self) -> None:
        """Drop this version's catalog entry without deleting any files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")


@dataclass(frozen=True)
class Table:
    """A table stored under ``folder``, partitioned by at most one column, with each file ordered by ``sorted_by``.

    A table with a ``key`` supports patches and gets a new version on every :meth:`publish`; other tables get one only
    when rows are overwritten. Versions are stamped with ``load_date``, which defaults to today.
    """

    spark: SparkSession
    name: str
    folder: str
    partition_by: str | None = None
    buckets: Buckets | None = None
    sorted_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    load_date: date | None = None
    own_folders: ManagedFolders = field(
        default_factory=ManagedFolders, compare=False, repr=False
    )

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the latest published rows, including writes from other sessions, or an earlier ``version``."""
        if version:
            return self.spark.sql(self._rows_sql(version, version.parts()))
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def live(self) -> TableVersion | None:
        """Return the version currently visible to readers, or None if the table does not exist."""
        if not self.exists():
            return None
        match = re.search(
            r"FROM (\S+)__v(\d+)\b",
            _describe_table(self.spark, self.name).get("View Text", ""),
        )
        if not match or match[1].lower() != self.name.lower():
            raise TargetError(
                f"{self.name} was not made by a load, so loads do not write it"
            )
        return TableVersion(self.spark, self.name, int(match[2]))

    def known_versions(self) -> list[TableVersion]:
        """List all versions in the catalog, oldest first, including expired and unpublished ones."""
        database, _, name = self.name.lower().rpartition(".")
        tables = self.spark.sql(
            f"SHOW TABLES IN {database} LIKE '{name}__v*'"
        ).collect()
        suffixes = (row.tableName.removeprefix(f"{name}__v") for row in tables)
        return [
            TableVersion(self.spark, self.name, number)
            for number in sorted(int(s) for s in suffixes if s.isdigit())
        ]

    def versions(self) -> list[TableVersion]:
        """List the readable versions, oldest first. The last one is the live version."""
        live_version = self.live()
        published = [
            version
            for version in self.known_versions()
            if live_version and version.number <= live_version.number
        ]
        return [
            version for version in published if "expired" not in version.properties()
        ]

    def parts(self) -> list[PartitionSegment]:
        """List the partition segments of the live version."""
        live_version = self.live()
        return live_version.parts() if live_version else []

    def partitions(self) -> list[str]:
        """List the distinct partition values as strings."""
        return sorted({part.partition for part in self.parts()})

    def bucketed_by(self, key_cols: Sequence[str], num_buckets: int | None) -> "Table":
        """Return a copy with ``num_buckets`` buckets, if any. An existing table keeps its original bucket count."""
        if live_version := self.live():
            num_buckets = int(
                _describe_table(self.spark, live_version.name).get("Num Buckets", 0)
            )
        return dataclasses.replace(
            self, buckets=Buckets(num_buckets, tuple(key_cols)) if num_buckets else None
        )

    def by_bucket(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` to one task per bucket, if bucketed, to avoid every task writing to every bucket."""
        return (
            rows.repartition(self.buckets.number, *self.buckets.key)
            if self.buckets
            else rows
        )

    def companion(self, suffix: str) -> "Table":
        """Return an unpartitioned companion table, named by appending ``suffix`` to this table's name."""
        return Table(
            self.spark,
            f"{self.name}_{suffix}",
            f"{self.folder}_{suffix}",
            own_folders=self.own_folders,
        )

    def check_usable(self, mode: Mode = Mode.REPLACE) -> None:
        """Fail fast, before any data is read, if the table cannot be written in ``mode``."""
        if self.live() and Mode(mode) is Mode.FAIL:
            raise TargetError(f"Table {self.name} exists already")
        ensure_folder(self.spark, self.folder)

    def require_partition_column(self) -> str:
        """Return the partition column or raise if there is none. For jobs that overwrite individual partitions."""
        if not self.partition_by:
            raise TargetError(f"{self.name} must have a partition column")
        return self.partition_by

    def create(self, schema: dict[str, str] | str) -> None:
        """Create an empty table if it does not exist. ``schema`` is a name-to-type mapping or a DDL string."""
        if not self.exists():
            self._succeed(0, schema, [])

    def append(self, rows: DataFrame) -> int:
        """Append ``rows``, matching columns by name, and return the row count."""
        if live_version := self.live():
            schema = dict(live_version.stored().dtypes)
            if schema.keys() != set(rows.columns):
                raise TargetError(
                    f"Columns differ from those of {self.name}: {sorted(schema.keys() ^ rows.columns)}"
                )
            rows = rows.select(
                *(
                    F.col(quoted_name(name)).cast(dtype)
                    for name, dtype in schema.items()
                )
            )
        return self._extend(self.draft(rows))

    def append_missing(self, rows: DataFrame, key_cols: Sequence[str]) -> int:
        """Append only rows whose key is not yet in the table. Idempotent, so it is safe to retry after a failure."""
        if self.exists():
            rows = rows.join(
                prune_to_batch_keys(self.read(), rows, key_cols),
                list(key_cols),
                "left_anti",
            )
        return self.append(rows)

    def patch(self, rows: DataFrame) -> int:
        """Upsert ``rows`` by key without rewriting existing files (merge-on-read), and return the row count.

        Reads incur an anti join until the partition is overwritten.
        """
        if not self.key:
            raise TargetError(f"{self.name} has no key to patch by")
        patch_number = 1 + max(
            (int(part.segment.split("-")[1]) for part in self.parts() if part.is_patch),
            default=0,
        )
        return self._extend(self._written(rows, f"{_PATCH}-{patch_number:09d}"))

    def replace(self, rows: DataFrame, partitions: Iterable | None = None) -> int:
        """Stage and publish ``rows``, which may be derived from this table, and return the row count."""
        staged = self.draft(rows)
        self.publish(staged, partitions)
        return staged.n_rows

    def draft(self, rows: DataFrame) -> StagedWrite:
        """Stage ``rows`` in a new segment."""
        return self._written(rows, _LOAD)

    def drafted(self, staged: StagedWrite) -> DataFrame:
        """Read the rows of a staged write."""
        return self.spark.read.schema(_columns_sql(staged.columns)).parquet(
            staged.folder
        )

    def discard(self, staged: StagedWrite) -> None:
        """Delete a write that this run staged and will not publish."""
        self.own_folders.remove(self.spark, staged.folder)

    def publish(self, staged: StagedWrite, partitions: Iterable | None = None) -> None:
        """Commit a staged write, overwriting the table or, if ``partitions`` is given, only those and its own."""
        live_version, retained_parts = self.live(), []
        if live_version and partitions is not None:
            if dict(live_version.stored().dtypes) != staged.columns:
                raise TargetError(
                    f"Only a load of the whole table can change the columns of {self.name}"
                )
            live_parts = live_version.parts()
            overwritten = {
                *map(str, partitions),
                *(part.partition for part in staged.parts),
            }
            retained_parts = [
                part for part in live_parts if part.partition not in overwritten
            ]
            if retained_parts == live_parts and not self.key:
                live_version.add(staged.parts)
                return
        self._succeed(
            live_version.number + 1 if live_version else 1,
            staged.columns,
            retained_parts + staged.parts,
        )

    def _extend(self, staged: StagedWrite) -> int:
        """Add a staged write to the live version and return its row count. Its schema must match the table's."""
        live_version = self.live()
        if not live_version:
            self._succeed(1, staged.columns, staged.parts)
        elif not staged.n_rows:
            self.discard(staged)
        else:
            if any(part.is_patch for part in staged.parts):
                self.spark.sql(
                    f"ALTER VIEW {self.name} AS {self._rows_sql(live_version, staged.parts)}"
                )
            live_version.add(staged.parts)
        return staged.n_rows

    def _written(self, rows: DataFrame, prefix: str) -> StagedWrite:
        segment = (
            f"{_SEGMENT}={prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
        )
        segment_dir = f"{self.folder}/{segment}"
        observation = Observation()
        rows = rows.observe(observation, F.count("*").alias("rows"))
        with configured(rows.sparkSession, _WRITE_CONF):
            if self.buckets:
                # Bucketed writes require saveAsTable. The staging table is external, so dropping it keeps the files.
                staging_table, writer = (
                    f"{self.name}__draft_{uuid4().hex[:12]}",
                    rows.write.bucketBy(*self.buckets),
                )
                writer = writer.sortBy(*self.sorted_by) if self.sorted_by else writer
                writer.saveAsTable(
                    staging_table,
                    "parquet",
                    partitionBy=self.partition_by,
                    path=segment_dir,
                )
                self.spark.sql(f"DROP TABLE {staging_table}")
            else:
                sort_cols = (
                    [self.partition_by, *self.sorted_by]
                    if self.partition_by
                    else self.sorted_by
                )
                sorted_df = (
                    rows.sortWithinPartitions(*sort_cols) if self.sorted_by else rows
                )
                sorted_df.write.parquet(segment_dir, partitionBy=self.partition_by)
        paths = (
            [f"{segment}/{name}" for name in list_subfolders(self.spark, segment_dir)]
            if self.partition_by
            else [segment]
        )
        self.own_folders.record(
            [segment_dir, *(f"{self.folder}/{path}" for path in paths)]
        )
        return StagedWrite(
            segment_dir,
            list(map(PartitionSegment, paths)),
            dict(rows.dtypes),
            observation.get["rows"],
        )

    def _succeed(
        self,
        version_number: int,
        schema: dict[str, str] | str,
        parts: Sequence[PartitionSegment],
    ) -> None:
        """Create an unpublished version, replacing any left by an interrupted load, then point the view at it."""
        version = TableVersion(self.spark, self.name, version_number)
        layout_sql = (
            f"PARTITIONED BY ({', '.join(filter(None, (_SEGMENT, self.partition_by)))})"
        )
        if self.buckets:
            layout_sql += f" CLUSTERED BY ({', '.join(self.buckets.key)}) INTO {self.buckets.number:d} BUCKETS"
        version.forget()
        self.spark.sql(
            f"CREATE TABLE {version.name} ({_columns_sql(schema)}, {_SEGMENT} string) USING parquet {layout_sql} "
            f"LOCATION {_sql_string_literal(ensure_folder(self.spark, self.folder))} "
            f"TBLPROPERTIES (published_on = '{self.load_date or datetime.now(UTC):%Y-%m-%d}')"
        )
        version.add(parts)
        self.spark.sql(
            f"{'ALTER' if self.exists() else 'CREATE'} VIEW {self.name} AS {self._rows_sql(version, parts)}"
        )

    def _rows_sql(
        self, version: TableVersion, parts: Sequence[PartitionSegment]
    ) -> str:
        base_query = f"SELECT * EXCEPT ({_SEGMENT}) FROM {version.name} AS stored"
        if not any(part.is_patch for part in parts):
            return base_query
        if not self.key:
            raise TargetError(
                f"{self.name} has patches, so it must be opened with its key"
            )
        join_keys = filter(None, (*self.key, self.partition_by))
        return (
            f"{base_query} LEFT ANTI JOIN {version.name} AS patch "
            f"ON patch.{_SEGMENT} > '{_PATCH}' AND patch.{_SEGMENT} > stored.{_SEGMENT} AND "
            + " AND ".join(f"patch.{name} = stored.{name}" for name in join_keys)
        )


@dataclass(frozen=True)
class Warehouse:
    """A catalog database and the root directory for its tables, models and streaming checkpoints."""

    spark: SparkSession
    database: str
    folder: str
    own_folders: ManagedFolders = field(
        default_factory=ManagedFolders, compare=False, repr=False
    )

    @classmethod
    def open(cls, spark: SparkSession, database: str, folder: str) -> "Warehouse":
        """Open a warehouse, creating its database if needed. Tables outlive the session only if the catalog does."""
        folder = ensure_folder(spark, folder)
        if not spark.catalog.databaseExists(validate_identifier(database)):
            if list_subfolders(spark, f"{folder}/tables"):
                raise TargetError(
                    f"{folder} holds tables, but this catalog has no database {database}"
                )
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_string_literal(f'{folder}/managed')}"
            )
        return cls(spark, database, folder)

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create a new, empty warehouse in the cluster's shared directory."""
        database = f"cardsift_{uuid4().hex}"
        return cls.open(spark, database, f"{shared_folder(spark)}/{database}")

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view in this warehouse."""
        return f"{self.database}.{validate_identifier(name)}"

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return a handle to a table in this warehouse. The table does not have to exist yet."""
        table_dir = f"{self.folder}/tables/{name.lower()}"
        return Table(
            self.spark,
            self.qualified(name),
            table_dir,
            partition_by,
            own_folders=self.own_folders,
        )


def validate_identifier(name: str) -> str:
    """Check that a database or table name is a valid unquoted SQL identifier, and return it."""
    if not (name.isascii() and name.isidentifier()):
        raise TargetError(
            f"{name!r} is no valid name; use letters, digits and underscores"
        )
    return name


def _columns_sql(schema: dict[str, str] | str) -> str:
    if isinstance(schema, str):
        return schema
    return ", ".join(f"{quoted_name(name)} {dtype}" for name, dtype in schema.items())


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    """Return catalog metadata for a table or view. It is listed after the columns, so no column name can shadow it."""
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
