"""Queries that run each corpus operator with production parameters on the full tables in a data directory.

Where an operator returns text or token ids, the query reports their digests for comparison across runs or systems.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.llm.columns import assign_fold, text_bytes
from cardsift.llm.embedding_duplicates import find_embedding_duplicates
from cardsift.llm.jaccard import jaccard_join
from cardsift.llm.language import identify_languages, train_language_model
from cardsift.llm.likelihood import score_likelihood
from cardsift.llm.mixing import mix_sources
from cardsift.llm.neighbours import nearest_neighbours
from cardsift.llm.pieces import decode, encode, load_vocabulary
from cardsift.llm.sharding import ShardTree, write_shards
from cardsift.llm.substrings import remove_repeated_passages
from cardsift.llm.toxicity import train_toxicity_model
from cardsift.sources.tables import read_table

DOCUMENTS = "documents"
EMBEDDINGS = "embeddings"
LABELS = "labels"

SHARD_TREE = ShardTree.regular(n_regions=3, racks_per_region=2, shards_per_rack=4)
QUERY_ID_STEP = 20

_ID_BYTES = 8


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = load_vocabulary()
    encoded = encode(read_table(spark, data_dir, DOCUMENTS), vocabulary, packed=True)
    return decode(encoded, vocabulary).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, DOCUMENTS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of one of five folds from training."""
    labels = read_table(spark, data_dir, LABELS).filter(~_is_held_out(5, 0))
    _, scores = train_toxicity_model(read_table(spark, data_dir, DOCUMENTS), labels)
    return scores.select(
        "doc_id", _is_held_out(5, 0).alias("held_out"), "score", "predicted", "language"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 24 shards and return each one's location, plus its shard if one more were added."""
    return write_shards(read_table(spark, data_dir, DOCUMENTS), SHARD_TREE).select(
        "doc_id",
        (text_bytes() + _ID_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        SHARD_TREE.grown().shard_of(F.col("doc_id")).alias("grown_shard"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, EMBEDDINGS)
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors
    )


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's word counts and a digest of its remaining words."""
    normalised_text = F.trim(
        F.regexp_replace(
            "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~_is_held_out(4, 2)))
    )
    return predictions.select(
        "doc_id", _is_held_out(4, 2).alias("held_out"), "lang_pred", "score"
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under unigram and hidden Markov models, holding out one of ten folds."""
    scores = score_likelihood(
        read_table(spark, data_dir, DOCUMENTS), ~_is_held_out(10, 0)
    )
    held_out = (~F.col("is_training")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return jaccard_join(read_table(spark, data_dir, DOCUMENTS))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label using a cosine similarity threshold of 0.98."""
    return find_embedding_duplicates(read_table(spark, data_dir, EMBEDDINGS))


def _is_held_out(n_folds: int, held_out_fold: int) -> Column:
    return assign_fold(n_folds).eqNullSafe(held_out_fold)
