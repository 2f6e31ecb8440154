"""From raw documents to a tokenised training mix. Part of ``fleet_telemetry.llm``.

Each stage takes ``(spark, docs, data_dir)`` and works on all rows that the stage before kept. All but the last
return the columns they were given, extra ones included. An empty table stays empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fleet_telemetry.llm.common import read_table
from fleet_telemetry.llm.language_id import (
    filter_by_language_score,
    train_language_model,
)
from fleet_telemetry.llm.mixing import mix_documents
from fleet_telemetry.llm.piece_encoding import tokenize_documents
from fleet_telemetry.llm.piece_vocabulary import load_vocabulary
from fleet_telemetry.llm.secret_scan import (
    generate_training_samples,
    redact_secrets,
    train_randomness_model,
)
from fleet_telemetry.llm.simhash import drop_near_duplicates
from fleet_telemetry.sources.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language learned from the labelled rows."""
    return filter_by_language_score(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Exact duplicates are removed too."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    model = train_randomness_model(generate_training_samples(docs))
    return redact_secrets(docs, model).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the source weights. Copies keep their ``doc_id``."""
    return mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every row, including copies, as SentencePiece token ids and verify by decoding. Null text has no ids."""
    return tokenize_documents(docs, load_vocabulary())


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
