"""Small test corpora and helpers. All texts and vectors are synthetic."""

import re
from collections import defaultdict
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"

SYLLABLES = {
    "north": ("th", "er", "ing", "wh", "st", "ou", "ly", "nd"),
    "east": ("sch", "ung", "ei", "ü", "tz", "ge", "keit", "pf"),
    "south": ("ción", "ado", "ll", "os", "ñ", "que", "ja", "mi"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345 ... !!",
    "nul\x00inside and no-break space\x1cseparator\x85next",
    "MIXED Case ÀÉ İ ß ǅ",
    "漢字だけの文章です \U0001f9ff\U0001f600 �",
    "  leading and   trailing  ",
    "y" * 3000,
]

# Names that collide with the operators' internal columns.
COLLIDING_COLUMN_NAMES = (
    "bucket",
    "copies",
    "key",
    "digest",
    "component",
    "rate",
    "draw",
    "pos",
    "col",
    "order",
    "_c0",
    "a.b",
)


def generate_words(rng: Random, n_words: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return words


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode()
    return re.findall(r"[^\x20\x09-\x0D]+", (text.lower() if lower else text).decode())


def documents(spark, rows: Iterable[tuple], n_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from (id, text) tuples with optional trailing language and source."""
    padded_rows = [
        (*row, "north", "web")[:4] if len(row) == 2 else (*row, "web")[:4]
        for row in rows
    ]
    df = spark.createDataFrame(
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
        DOCUMENT_SCHEMA,
    )
    return df.repartition(n_partitions).checkpoint()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    non_string_cols = F.create_map(F.lit("k"), F.lit(1)).alias(
        "tags"
    ), F.timestamp_seconds(F.lit(86400)).alias("seen_at")
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES),
        *non_string_cols,
    )


def assert_clashing_columns_preserved(result: DataFrame) -> None:
    row = result.withColumn("seen_at", F.unix_seconds("seen_at")).first()
    assert [row[name] for name in COLLIDING_COLUMN_NAMES] == list(
        COLLIDING_COLUMN_NAMES
    )
    assert (row["tags"], row["seen_at"]) == ({"k": 1}, 86400)


def compute_degrees_and_components(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int | None]]:
    """Return each row's degree and the minimum id in its connected component, given edges between row indices."""
    neighbors = defaultdict(set)
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    results = []
    for row_index in range(len(ids)):
        visited, frontier = set(), {row_index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        results.append(
            (
                len(neighbors[row_index]),
                min(
                    (ids[node] for node in visited if ids[node] is not None),
                    default=None,
                ),
            )
        )
    return results


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
