"""Pipeline that turns raw documents into a shuffled, tokenized training mix.

Each stage consumes the output of the previous one, and all but the last return the same columns. Intermediate results
are materialized as Parquet in the session's shared directory, so losing an executor never recomputes an earlier stage.
All stages accept empty input and pass extra columns through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.llm.columns import AliasedTable
from cardsift.llm.jaccard import drop_near_duplicates
from cardsift.llm.language import filter_by_language_confidence, train_language_model
from cardsift.llm.mixing import mix_sources
from cardsift.llm.pieces import encode, load_vocabulary
from cardsift.llm.queries import DOCUMENTS
from cardsift.llm.substrings import remove_repeated_passages
from cardsift.session import written
from cardsift.sources.tables import read_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the documents' labels and drop texts that are null or clearly match no label."""
    return filter_by_language_confidence(docs, train_language_model(docs))


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and recompute ``n_chars``.

    Documents that lose all their words are dropped; unchanged documents are always kept.
    """
    aliased = AliasedTable(docs, "text", "n_chars")
    deduped = remove_repeated_passages(
        aliased.rows(
            text=F.col("text"),
            n_chars=F.col("n_chars"),
            has_text=F.col("text").isNotNull(),
        )
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered = deduped.filter(is_unchanged | (F.col("n_removed") < F.col("n_words")))
    return aliased.restored(
        filtered.withColumns(
            {"text": F.when(F.col("has_text"), F.col("text")), "n_chars": n_chars}
        )
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample small sources and shuffle the documents. Null counts as a source, and copies keep their original id."""
    input_cols = ("doc_id", "text", "source")
    aliased = AliasedTable(docs, *input_cols)
    return aliased.restored(
        mix_sources(aliased.rows(**{name: F.col(name) for name in input_cols}))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null or empty text yields only the BOS and EOS tokens."""
    encoded = encode(docs, load_vocabulary())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", drop_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
