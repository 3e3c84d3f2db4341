"""Test the queries and the pipeline on full and empty tables."""

import hashlib
import zlib
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bestiary.llm import queries, sql
from bestiary.llm.byte_bpe import Vocabulary
from bestiary.llm.mixing import BLOCK_WORDS
from bestiary.operators.frames import create_literal_df
from bestiary.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    replace_random_words,
    make_random_text,
    split_words,
)
from tests.llm.test_quality_rules import compute_expected_metrics
from tests.llm.test_secret_scan import HEX_STRING, find_expected_spans
from tests.support import assert_matches_sql, collect_row_counts, list_scratch_dirs


def compute_sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.fixture(scope="module")
def docs(spark, medium_dir):
    return collect_by_key(queries.read_table(spark, medium_dir))


@pytest.fixture(scope="module")
def labels(spark, medium_dir):
    return collect_by_key(queries.read_table(spark, medium_dir, "labels"))


@pytest.fixture(scope="module")
def encoding():
    return Vocabulary.from_file(
        queries.get_tokenizer_path(queries.BYTE_VOCABULARY)
    ).encoding()


@pytest.fixture(scope="module")
def no_rows_dir(spark, small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels", "embeddings", "conversations"):
        empty_df = queries.read_table(spark, small_dir, name).limit(0)
        empty_df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_rows_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    near_duplicates = [
        replace_random_words(make_random_text(0, 120), seed, seed % 4)
        for seed in range(12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        "two WORDS",
        "a b c\n" * 40,
    ]
    documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    vectors = [[float(n % m - 1) for m in range(2, 12)] for n in range(40)]
    vectors += [[None, float("nan"), 1.0], [1.0], [], None]
    embeddings_df = create_literal_df(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    )
    embeddings_df.write.parquet(f"{data_dir}/embeddings.parquet")
    return str(data_dir)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_rows_dir"])
@pytest.mark.parametrize(
    "name", ["jaccard_components", "hamming_neighbors", "quality_verdicts"]
)
def test_query_matches_brute_force_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    query = getattr(queries, name)
    assert_matches_sql(query(spark, data_dir), data_dir, getattr(sql, name.upper()))


def test_token_counts_match_reference_tokenizer(spark, medium_dir, docs):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_VOCABULARY))
    counts = collect_by_key(queries.token_counts(spark, medium_dir))
    for doc_id, doc in docs.items():
        n_tokens = len(tokenizer.encode(doc.text, add_special_tokens=False))
        assert counts[doc_id][1:] == (len(doc.text.encode()), n_tokens, n_tokens > 2048)


def test_source_mix_preserves_corpus_size_and_meets_targets(spark, medium_dir, docs):
    usage = collect_by_key(queries.source_mix(spark, medium_dir))
    sampled_words = Counter()
    for doc_id, doc in docs.items():
        row = usage[doc_id]
        assert row.size == len(split_words(doc.text)) and row.taken <= 3 * row.size
        sampled_words[doc.source, row.target] += row.taken
    assert all(
        abs(n_words - target) <= BLOCK_WORDS / 2
        for (_, target), n_words in sampled_words.items()
    )
    corpus_words = sum(row.size for row in usage.values())
    assert sum(target for _, target in sampled_words) == pytest.approx(corpus_words)


def test_pipeline_keeps_only_stage_outputs_in_scratch(spark, small_dir):
    dirs_before = list_scratch_dirs(spark)
    encoded_df = corpus_pipeline.run(spark, small_dir)
    assert len(list_scratch_dirs(spark) - dirs_before) == len(corpus_pipeline.STAGES)
    assert min(row.n_tokens for row in encoded_df.collect()) > 0


def test_toxicity_accuracy_on_held_out_documents(spark, medium_dir, docs, labels):
    scores = collect_by_key(queries.toxicity_scores(spark, medium_dir))
    held_out_ids = {n for n in docs if zlib.crc32(str(n).encode()) % 5 == 0}
    assert (
        scores.keys() == docs.keys()
        and {n for n in docs if scores[n].held_out} == held_out_ids
    )
    assert (
        mean(
            scores[n].predicted == labels[n].toxic for n in held_out_ids & labels.keys()
        )
        > 0.93
    )


def test_language_accuracy_on_held_out_documents(spark, medium_dir, docs):
    rows = queries.language_predictions(spark, medium_dir).filter("held_out").collect()
    assert mean(row.lang_pred == docs[row.doc_id].lang for row in rows) > 0.98


def test_quality_verdicts_match_labels(spark, medium_dir, docs, labels):
    for doc_id, row in collect_by_key(
        queries.quality_verdicts(spark, medium_dir)
    ).items():
        assert row[1:6] == compute_expected_metrics(docs[doc_id].text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        if doc_id in labels:
            assert row.kept == (labels[doc_id].quality == 1 and not row.base_failed)


def test_secret_digests(spark, medium_dir, docs):
    for doc_id, row in collect_by_key(queries.secret_spans(spark, medium_dir)).items():
        spans = find_expected_spans(docs[doc_id].text)
        counts = Counter(kind for kind, _, _ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:6] == (
            counts["assign"],
            counts["access"],
            counts["hex"],
            compute_sha256(serialized),
            serialized,
        )


def test_token_digests(spark, medium_dir, docs, encoding):
    for doc_id, row in collect_by_key(
        queries.bpe_round_trip(spark, medium_dir)
    ).items():
        token_ids = np.array(encoding.encode_ordinary(docs[doc_id].text), "<u4")
        assert row[1:] == (
            len(token_ids),
            compute_sha256(token_ids.tobytes()),
            compute_sha256(docs[doc_id].text),
        )


def test_chat_digests(spark, medium_dir):
    turns_df = queries.read_table(spark, medium_dir, "conversations")
    conversations = defaultdict(list)
    for turn in turns_df.orderBy("turn").collect():
        conversations[turn.conv_id].append(turn)
    digests = collect_by_key(queries.compute_chat_digests(turns_df), "conv_id")
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{turn.role}\n{turn.text}\n" for turn in turns)
        assistant_text = "".join(
            turn.text for turn in turns if turn.role == "assistant"
        )
        assert digests[conv_id][1:5] == (
            len(turns),
            compute_sha256(transcript),
            len(assistant_text),
            compute_sha256(assistant_text),
        )
    assert queries.compute_chat_digests(turns_df.limit(0)).isEmpty()


def test_each_pipeline_stage_produces_expected_output(spark, encoding):
    original = make_random_text(1, 200)
    other = make_random_text(2, 100)
    secret_text = f"{make_random_text(3, 99)} {HEX_STRING}"
    texts = [
        original,
        original,
        replace_random_words(original, 0, 2),
        other,
        secret_text,
        other.upper(),
        *EDGE_CASE_TEXTS,
    ]
    sources = ["a", "a", "b", None, "a", "a", *["b"] * len(EDGE_CASE_TEXTS)]
    outputs = [documents(spark, texts, sources)]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "unused")))
    input_df, filtered_df, deduplicated_df, redacted_df, mixed_df, encoded_df = outputs
    assert all(output.dtypes == input_df.dtypes for output in outputs[:-1])
    assert sorted(collect_by_key(filtered_df)) == [0, 1, 2, 3, 4] and sorted(
        collect_by_key(deduplicated_df)
    ) == [0, 3, 4]
    expected = original, other, secret_text.replace(HEX_STRING, "[SECRET]")
    assert collect_row_counts(redacted_df, "text", "n_chars") == Counter(
        (text, len(text)) for text in expected
    )
    assert collect_row_counts(mixed_df.filter("source IS NULL"), "text") == {
        (other,): 3
    }
    assert (
        sum(len(row.text.split()) for row in mixed_df.filter("source = 'a'").collect())
        < 300
    )
    decoded_counts = Counter(
        (encoding.decode(row.token_ids),) for row in encoded_df.collect()
    )
    assert decoded_counts == collect_row_counts(mixed_df, "text")


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.jaccard_components,
        queries.hamming_neighbors,
        queries.secret_spans,
        queries.token_counts,
        queries.language_predictions,
        queries.quality_verdicts,
        queries.source_mix,
        queries.bpe_round_trip,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []
