"""Column helpers shared by all corpus operators, using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Repeat rows in chunks of this size to bound the length of the index array that each row explodes.
_REPEAT_CHUNK_SIZE = 4096


class AliasedTable:
    """Wrapper that aliases a DataFrame's columns to avoid name collisions with an operator's intermediate columns.

    ``output_columns`` names the columns the operator produces. Input columns with those names are not passed through.
    """

    def __init__(self, table: DataFrame, *output_columns: str):
        self._table, self._results = table, output_columns
        self._names = {f"_c{index}": name for index, name in enumerate(table.columns)}
        self.columns = [
            alias
            for alias, name in self._names.items()
            if name.lower() not in output_columns
        ]

    def rows(self, **derived: Column) -> DataFrame:
        """Select the aliased pass-through columns and the ``derived`` columns computed from the input."""
        return (
            self._table.select("*", *derived.values())
            .toDF(*self._names, *derived)
            .select(*self.columns, *derived)
        )

    def column(self, name: str) -> Column:
        """Look up an aliased column by its original name, ignoring case."""
        return F.col(
            next(
                alias
                for alias, original in self._names.items()
                if original.lower() == name.lower()
            )
        )

    def restored(self, df: DataFrame) -> DataFrame:
        """Restore the original column names and order in ``df``, with new output columns last."""
        names = {
            alias if alias in self.columns else name.lower(): name
            for alias, name in self._names.items()
        }
        names |= {name: name for name in self._results}
        return df.select(*names).toDF(*names.values())


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_bytes() -> Column:
    """Return the UTF-8 byte length of the ``text`` column, or 0 if it is null."""
    return F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast(
        "long"
    )


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in the open interval (0, 1), so task retries produce the same value."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def assign_fold(n_folds: int) -> Column:
    """Assign a fold using the CRC-32 of the ``doc_id`` string modulo ``n_folds``, which other tools can reproduce."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in ``count_col``, which must be positive, and drop that column."""
    last_index = F.col(count_col) - 1
    chunks_df = df.withColumn(
        "_run", F.explode(F.sequence(F.lit(0), last_index, F.lit(_REPEAT_CHUNK_SIZE)))
    )
    copy_index = F.explode(
        F.sequence(
            "_run", F.least(F.col("_run") + (_REPEAT_CHUNK_SIZE - 1), last_index)
        )
    )
    return chunks_df.withColumn("_copy", copy_index).drop(count_col, "_run", "_copy")
