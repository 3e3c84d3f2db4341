"""Queries that run the corpus operators with production settings on tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from bestiary.functions.logic import any_of
from bestiary.llm import byte_bpe
from bestiary.llm.chat_format import format_conversations, parse_turns, unescape
from bestiary.llm.columns import text_or_empty
from bestiary.llm.hamming_search import find_nearest_codes, binarize_vectors
from bestiary.llm.jaccard_join import jaccard_join
from bestiary.llm.language_id import train_language_model
from bestiary.llm.mixing import mix_sources
from bestiary.llm.quality_rules import BASE_RULES, apply_quality_rules
from bestiary.llm.secret_scan import BASE_DETECTORS, scan_secrets
from bestiary.llm.token_counts import count_tokens
from bestiary.llm.toxicity import train_toxicity
from bestiary.sources.scratch import materialize

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 2048


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder) / name)


def rotating_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return [index % 3 + 1 for index in range(len(sources))]


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the training split of ``labels`` and score every document."""
    docs = read_table(spark, data_dir)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and degree at 0.9 Jaccard similarity on 3-word shingles."""
    return jaccard_join(read_table(spark, data_dir), shingle_words=3, threshold=0.9)


def hamming_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 20th embedding by Hamming distance on sign bits."""
    codes = binarize_vectors(read_table(spark, data_dir, "embeddings"), "embedding")
    codes = materialize(codes.select("vec_id", "code"))
    return find_nearest_codes(
        codes, codes.filter(col("vec_id") % 20 == 0), key="vec_id", k=10
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the training split and predict every document's language."""
    docs = read_table(spark, data_dir).withColumn("held_out", is_held_out())
    predictions = train_language_model(docs.filter("NOT held_out")).predict(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, using ``doc_id`` as repository and ``source`` as owner."""

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda span: span[field].isin(*values))

    def count_spans(field: str, value: str) -> Column:
        return size(filter_spans(field, value)).cast("bigint").alias(f"n_{value}")

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    kinds = [detector.kind for detector in BASE_DETECTORS]
    return scan_secrets(
        read_table(spark, data_dir), repository="doc_id", owner="source"
    ).select(
        "doc_id",
        *(count_spans("kind", kind) for kind in kinds),
        sha2(serialize_spans(filter_spans("kind", *kinds)), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
        *(
            count_spans("verdict", verdict)
            for verdict in ("live", "shared", "placeholder", "example")
        ),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    return count_tokens(
        read_table(spark, data_dir), get_tokenizer_path(WORD_VOCABULARY)
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic measures, whether it fails a base rule, and if it is kept."""
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = any_of(rule.rejects(col) for rule in BASE_RULES).alias("base_failed")
    evaluated_df = apply_quality_rules(read_table(spark, data_dir), report=report)
    return evaluated_df.select("doc_id", *report, base_failed, "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    return mix_sources(read_table(spark, data_dir), rotating_weights).usage()


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.from_file(get_tokenizer_path(BYTE_VOCABULARY))
    encoded = byte_bpe.encode(read_table(spark, data_dir), vocabulary)
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(byte_bpe.pack_token_ids(spark, col("token_ids")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the turns and the text used for the loss."""

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed_df = format_conversations(turns).withColumns(
        {
            "turns": parse_turns(col("formatted")),
            "trained": array_join(transform(loss_texts, unescape), ""),
        }
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(transform("turns", serialize_turn), ""), 256).alias(
            "turns_sha256"
        ),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
        "is_valid",
        "first_fault",
    )
