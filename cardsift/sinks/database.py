"""Read from and write to an external relational database through Spark's JDBC data source.

Each task commits its inserts independently, so a task retried after executor loss can insert duplicates.
Rows are therefore written to a staging table, then moved to the target in one transaction after a row count check.
"""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from cardsift.errors import TargetError
from cardsift.functions.numbers import finite
from cardsift.functions.text import null_if_empty, quoted_name
from cardsift.session import is_local_mode, shared_folder
from cardsift.sinks.warehouse import Mode, validate_identifier

URL_SETTING = "spark.cardsift.jdbc.url"
CREDENTIAL_ENV_VARS = {
    "user": "CARDSIFT_JDBC_USER",
    "password": "CARDSIFT_JDBC_PASSWORD",
}

_STAGING_ATTEMPTS = 3
# SQLSTATE codes for a missing table in Db2, PostgreSQL, MySQL, Derby and SQL Server.
_TABLE_NOT_FOUND_SQLSTATES = ("42704", "42P01", "42S02", "42X05", "S0002")


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection ``options``, such as user and password. The defaults target PostgreSQL."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    batch_rows: int = 10_000
    health_query: str = "SELECT 1 AS alive"
    rename_statement: str = "ALTER TABLE {old} RENAME TO {new}"
    stores_infinity: bool = True

    @classmethod
    def at(cls, url: str, **settings) -> "Database":
        """Return the database at ``url``, reading credentials from the variables in ``CREDENTIAL_ENV_VARS``."""
        credentials = {
            option: os.environ[name]
            for option, name in CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        return cls(url, credentials, **settings)

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured in ``spark.cardsift.jdbc.url``, falling back to an :meth:`embedded` one."""
        url = spark.conf.get(URL_SETTING, None)
        return cls.at(url) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return a new Derby database for testing. It runs in the driver JVM, so remote executors cannot reach it."""
        if not is_local_mode(spark):
            raise TargetError(
                f"Set {URL_SETTING} to a database that all executors can reach"
            )
        folder = f"{shared_folder(spark).removeprefix('file:')}/derby_{uuid4().hex}"
        return cls(
            f"jdbc:derby:directory:{folder};create=true",
            health_query="SELECT 1 AS alive FROM sysibm.sysdummy1",
            rename_statement="RENAME TABLE {old} TO {new}",
            stores_infinity=False,
        )

    def check_usable(self, spark: SparkSession, table: str, mode: Mode) -> None:
        """Raise ``TargetError`` unless an executor can query the database and ``mode`` allows writing to ``table``."""
        try:
            self._reader(spark).option("query", self.health_query).load().collect()
        except (Py4JJavaError, PySparkException) as error:
            raise TargetError(
                "The database does not answer its health check"
            ) from error
        if self.has_table(spark, table) and Mode(mode) is Mode.FAIL:
            raise TargetError(f"Table {table} exists already")

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether ``table`` exists. Any error other than "table not found" is raised."""
        with self._connection(spark) as connection:
            try:
                return connection.createStatement().execute(
                    f"SELECT 1 FROM {validate_identifier(table)} WHERE 1 = 0"
                )
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES:
                    return False
                raise TargetError(
                    f"Cannot look for table {table}: {error.java_exception.getMessage()}"
                ) from error

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read ``table``, partitioning the read across connections by the integer column ``split_by`` if given."""
        reader = self._reader(spark).options(
            dbtable=validate_identifier(table), fetchsize=self.batch_rows
        )
        if split_by:
            low, high = self._query(
                spark,
                f'SELECT min("{split_by}") AS low, max("{split_by}") AS high FROM {table}',
            )
            reader = reader.options(
                partitionColumn=split_by,
                lowerBound=low or 0,
                upperBound=high or 0,
                numPartitions=self.max_connections,
            )
        return reader.load()

    def write(self, df: DataFrame, expected_count: int, table: str, mode: Mode) -> None:
        """Atomically write ``df``, which must have ``expected_count`` rows. Empty strings are stored as null."""
        spark = df.sparkSession
        with self._staged(self._storable(df), expected_count) as staging_table:
            rename_sql = self.rename_statement.format(old=staging_table, new=table)
            if Mode(mode) is Mode.FAIL or not self.has_table(spark, table):
                self.execute(spark, rename_sql)
            elif Mode(mode) is Mode.REPLACE:
                self.execute(spark, f"DROP TABLE {table}", rename_sql)
            else:
                column_list = ", ".join(
                    '"' + name.replace('"', '""') + '"' for name in df.columns
                )
                self.execute(
                    spark,
                    f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}",
                )

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements directly on the database in a single transaction."""
        with self._connection(spark) as connection:
            try:
                connection.setAutoCommit(False)
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Py4JJavaError as error:
                connection.rollback()
                raise TargetError(
                    f"The database refused a statement: {error.java_exception.getMessage()}"
                ) from error

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator:
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        try:
            connection = spark._jvm.java.sql.DriverManager.getConnection(
                self.url, properties
            )
        except Py4JJavaError as error:
            raise TargetError("Cannot connect to the database") from error
        try:
            yield connection
        finally:
            connection.close()

    @contextmanager
    def _staged(self, df: DataFrame, expected_count: int) -> Iterator[str]:
        spark = df.sparkSession
        staging_table = f"staging_{uuid4().hex[:20]}"
        writer = (
            df.repartition(self.max_connections).write.format("jdbc").mode("overwrite")
        )
        try:
            for _ in range(_STAGING_ATTEMPTS):
                writer.options(
                    **self.options,
                    url=self.url,
                    dbtable=staging_table,
                    batchsize=self.batch_rows,
                ).save()
                if (
                    self._query(spark, f"SELECT count(*) AS n FROM {staging_table}")[0]
                    == expected_count
                ):
                    yield staging_table
                    return
            raise TargetError(
                f"The staging table never held exactly {expected_count} rows"
            )
        finally:
            if self.has_table(spark, staging_table):
                self.execute(spark, f"DROP TABLE {staging_table}")

    def _storable(self, df: DataFrame) -> DataFrame:
        cleaners = {"string": null_if_empty} | (
            {} if self.stores_infinity else {"double": finite}
        )
        cleaned = {
            name: cleaners[dtype](F.col(quoted_name(name)))
            for name, dtype in df.dtypes
            if dtype in cleaners
        }
        return df.withColumns(cleaned)

    def _query(self, spark: SparkSession, query: str) -> tuple:
        return self._reader(spark).option("query", query).load().collect()[0]

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(**self.options, url=self.url)
