"""Tests for the JDBC sink (using Derby embedded in the test JVM) and SQL script execution."""

import pytest

from cardsift.errors import ScriptError, TargetError
from cardsift.plans import queries
from cardsift.plans.sql_script import run_script, script_log, split_statements
from cardsift.session import configured
from cardsift.sinks.database import URL_SETTING, Database
from cardsift.sources.tables import read_table
from tests.builders import feed, record, values


@pytest.fixture
def database(spark) -> Database:
    return Database.embedded(spark)


def test_has_table_distinguishes_connection_failure_from_missing_table(spark, database):
    assert not database.has_table(spark, "transactions")
    with pytest.raises(TargetError, match="Cannot connect"):
        Database("jdbc:derby:memory:absent").has_table(spark, "transactions")


def test_session_database_reads_credentials_from_environment(spark, monkeypatch):
    # Dummy username and JDBC URL.
    monkeypatch.setenv("CARDSIFT_JDBC_USER", "loader")
    with configured(spark, {URL_SETTING: "jdbc:postgresql://db.test/fraud"}):
        assert Database.of_session(spark).options["user"] == "loader"


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = [
        "SELECT ';', 'it''s;', 'a\\';', `x;y` -- don't;\nFROM t",
        '/* ; */ SELECT ";"',
    ]
    assert split_statements(";;\n".join(statements) + "; -- the end") == statements


def test_compound_statements_are_not_split_and_duplicate_column_names_are_suffixed(
    spark, warehouse
):
    statements = [
        "SELECT a.id, b.id, a.id AS ID_2 FROM range(1) a JOIN range(1) b ON a.id = b.id",
        "BEGIN DECLARE x INT DEFAULT 1; SELECT x; END",
        """-- nested; with a loop
        begin
            DECLARE n INT DEFAULT 0;
            WHILE n < 3 DO step: BEGIN SET n = n + 1; END step; END WHILE;
            IF n = 3 THEN SELECT CASE WHEN n > 0 THEN 'end; begin' END AS word; END IF;
        end""",
        "SELECT 'BEGIN' AS last",
    ]
    log_rows = (
        run_script(";\n".join(statements) + ";", warehouse)
        .orderBy("statement_no")
        .collect()
    )
    assert [row.statement for row in log_rows] == statements
    results = [spark.read.parquet(row.result_path).first().asDict() for row in log_rows]
    assert results == [
        {"id": 0, "id_2": 0, "ID_2_2": 0},
        {"x": 1},
        {"word": "end; begin"},
        {"last": "BEGIN"},
    ]


@pytest.mark.parametrize(
    "statement",
    [
        r"SELECT length(r'C:\') - length(';;')",
        "SELECT /* outer /* inner; */ still; a comment */ 1",
        "BEGIN SELECT begin FROM VALUES (1) AS shifts(begin); END",
        "BEGIN BEGIN SELECT 2; END; IF true THEN BEGIN SELECT 1; END; END IF; END",
        "BEGIN DECLARE EXIT HANDLER FOR SQLEXCEPTION BEGIN SELECT 1; END; SELECT 1; END",
    ],
)
def test_split_statements_handles_raw_strings_nesting_and_columns_named_begin(
    spark, statement
):
    assert spark.sql(statement).first()[0] == 1
    assert split_statements(f"{statement}; SELECT 'next';") == [
        statement,
        "SELECT 'next'",
    ]


def test_script_stops_at_first_failure_and_logs_every_statement(spark, warehouse):
    script = "CREATE TABLE t USING parquet AS SELECT 1 AS n; SELECT n + 1 FROM t; SELECT absent FROM t; DROP TABLE t"
    with pytest.raises(ScriptError, match="Statement 3"):
        run_script(script, warehouse)
    log_rows = script_log(warehouse).read().orderBy("statement_no").collect()
    assert [row.status for row in log_rows] == [
        "success",
        "success",
        "failed",
        "skipped",
    ]
    assert (
        log_rows[1].n_rows == 1
        and spark.read.parquet(log_rows[1].result_path).first()[0] == 2
    )
    assert (
        spark.catalog.tableExists(warehouse.qualified("t"))
        and spark.catalog.currentDatabase() == "default"
    )


def test_risk_digest_runs_on_sample_data(spark, data_root):
    log_rows = queries.sql_script_run(spark, str(data_root / "sf0.001")).collect()
    assert {row.status for row in log_rows} == {"success"} and log_rows[-2].n_rows > 0
