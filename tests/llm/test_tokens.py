"""Token counts and byte-level BPE against the libraries run on whole texts."""

from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from bestiary.llm.byte_bpe import Vocabulary, decode, encode, pack_token_ids
from bestiary.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY, get_tokenizer_path
from bestiary.llm.token_counts import count_tokens, count_merges
from bestiary.operators.frames import create_literal_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_random_text
from tests.support import collect_row_counts

RANDOM_TEXTS = [
    make_random_text(seed, 40, "ab'st1é.\n\t \xa0\x1f́　") for seed in range(60)
]
LATIN_CHAR_TEXTS = [f"a{c}b {c}{c}1 .{c}'s" for c in map(chr, range(0x310))]
LONG_TEXTS = [make_random_text(0, 20_000), "ab" * 20_000, "x" + " " * 5000 + "y"]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    *RANDOM_TEXTS,
    *LATIN_CHAR_TEXTS,
    *LONG_TEXTS,
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(get_tokenizer_path(BYTE_VOCABULARY))


@pytest.mark.parametrize("name", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_counts_match_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    docs_df = documents(spark, TEXTS).withColumn("n_tokens", lit("stale")).coalesce(2)
    assert collect_row_counts(
        count_tokens(docs_df, get_tokenizer_path(name)), "text", "n_tokens"
    ) == Counter(
        (text, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for text in TEXTS
    )


@given(st.text("ab", min_size=1, max_size=30), st.permutations(range(16)))
def test_heap_merge_count_matches_naive_bpe(word, order):
    tokens = ["a", "b", "aa", "ab"]
    ranks = dict(zip(((left, right) for left in tokens for right in tokens), order))
    symbols = list(word)
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(symbols)) if pair in ranks
    ]:
        i = min(candidates)[1]
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    assert len(word) - count_merges(list(word), ranks) == len(symbols)


def test_rejects_unsupported_tokenizer_type(spark, tmp_path):
    path = tmp_path / "tokenizer.json"
    path.write_text('{"model": {"type": "Unigram"}, "pre_tokenizer": null}')
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(documents(spark, []), str(path))


@pytest.mark.parametrize("chunk_chars", [5, 30_000])
def test_chunked_encoding_matches_reference_and_round_trips(
    spark, vocabulary, chunk_chars
):
    docs_df = documents(spark, TEXTS).withColumn("token_ids", lit("stale")).coalesce(2)
    rows = decode(encode(docs_df, vocabulary, chunk_chars), vocabulary).collect()
    tokenizer = vocabulary.encoding()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.token_ids == tokenizer.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_whitespace_run_exceeding_tokenizer_regex_limit_round_trips(spark, vocabulary):
    docs_df = documents(spark, ["a" + "\n" * 1_200_000 + "b"])
    decoded_df = decode(encode(docs_df, vocabulary), vocabulary)
    assert decoded_df.select(col("decoded") == col("text").cast("binary")).first()[0]


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    token_id_lists = [[lead_byte_id], [], None, [None], [-1], [10**6]]
    df = create_literal_df(
        spark, enumerate(token_id_lists), "n long, token_ids array<int>"
    ).coalesce(1)
    assert [row.decoded for row in decode(df, vocabulary).collect()] == [
        b"\xc3",
        b"",
        *[None] * 4,
    ]


def test_ids_are_packed_little_endian(spark):
    packed = spark.range(1).select(pack_token_ids(spark, lit([1, 258]))).first()[0]
    assert packed == bytes([1, 0, 0, 0, 2, 1, 0, 0])
