"""Pipeline that converts raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the input directory. All but the
last preserve their input columns. See each stage's underlying operator for how it handles nulls,
empty text and duplicate rows. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from bestiary.llm import byte_bpe
from bestiary.llm.jaccard_join import drop_near_duplicates
from bestiary.llm.mixing import mix_sources
from bestiary.llm.quality_rules import filter_by_quality
from bestiary.llm.queries import (
    BYTE_VOCABULARY,
    read_table,
    rotating_weights,
    get_tokenizer_path,
)
from bestiary.llm.secret_scan import redact_secrets
from bestiary.sources.scratch import materialize_job


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except example values shared by many sources. No documents are dropped."""
    return _recompute_char_counts(
        redact_secrets(docs, repository="doc_id", owner="source")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight, emitting each document once per epoch with the words it uses there."""
    return _recompute_char_counts(mix_sources(docs, rotating_weights).documents())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with byte-level BPE, replacing ``text`` with ``token_ids`` and ``n_tokens``."""
    vocabulary = byte_bpe.Vocabulary.from_file(get_tokenizer_path(BYTE_VOCABULARY))
    encoded_df = byte_bpe.encode(docs, vocabulary).drop("text")
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mix", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    A stage's intermediate results, such as shingle sets, are cleaned up once its output is written.
    """
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_job(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))
