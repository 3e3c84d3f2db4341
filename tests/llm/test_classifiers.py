"""Test the toxicity and language identification models on held-out rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from bestiary.llm import char_ngrams
from bestiary.llm.language_id import decode, make_codewords, train_language_model
from bestiary.llm.toxicity import train_toxicity
from bestiary.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    make_random_text,
)
from tests.support import collect_row_counts

# The toxic word and the languages are synthetic. Each language is just an alphabet.
TOXIC_WORD = "grobnak"
ALPHABETS = {"aa": "abcdefgh", "bb": "efghiklm", "cc": "äöüklmno", "dd": "абвгдежз"}


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


def test_trained_model_detects_toxicity_anywhere_in_text(spark):
    texts = [
        f"{make_random_text(n, 30)} {TOXIC_WORD * (n % 4 == 0)} {make_random_text(-n - 1000, 9)}"
        for n in range(300)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)]
    label_rows += [*label_rows[:10], (201, None), (None, 1), (9999, 1)]
    model = train_toxicity(
        documents(spark, texts), labels(spark, label_rows), max_training_rows=120
    )

    long_text = make_random_text(0, 15_000)
    holdout_texts = [
        *texts[200:],
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + f" {TOXIC_WORD.upper()}" * 400,
    ]
    scored = collect_by_key(
        model.score(documents(spark, holdout_texts).withColumn("score", lit("stale")))
    )
    assert all(0 <= row.score <= 1 for row in scored.values())
    flagged_ids = {n for n, row in scored.items() if row.score >= 0.5}
    assert flagged_ids == {*range(0, 100, 4), len(holdout_texts) - 1}


@pytest.mark.parametrize(("known", "score"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, known, score):
    docs = documents(spark, ["some text", None])
    assert collect_row_counts(
        train_toxicity(docs, labels(spark, known)).score(docs), "score"
    ) == {(score,): 2}


def test_conflicting_labels_score_one_half(spark):
    docs = documents(spark, ["same", "same"])
    model = train_toxicity(docs, labels(spark, [(0, 0), (1, 1)]))
    assert collect_row_counts(model.score(docs), "score") == {(0.5,): 2}


def test_predicts_languages_and_flags_mixed_text_as_ambiguous(spark):
    langs = [*ALPHABETS] * 40
    texts = [
        make_random_text(n, 5 + n % 40, ALPHABETS[lang]) for n, lang in enumerate(langs)
    ]
    invalid_df = documents(
        spark, [None, "12", "abc"], langs=["x", "y", None], ids=[200, 201, 202]
    )
    training_df = documents(spark, texts[:100], langs=langs).union(invalid_df)
    model = train_language_model(training_df, max_training_rows=80)
    assert model.languages == list(ALPHABETS)

    mixed_text = f"{make_random_text(0, 50, ALPHABETS['aa'])} {make_random_text(0, 50, ALPHABETS['dd'])}"
    language_switch_text = f"{make_random_text(0, 2000, ALPHABETS['aa'])} {make_random_text(0, 30_000, ALPHABETS['cc'])}"
    holdout_texts = [
        *texts[100:],
        mixed_text,
        language_switch_text,
        None,
        "",
        "12 + 34",
    ]
    rows = collect_by_key(
        model.predict(documents(spark, holdout_texts).withColumn("score", lit("stale")))
    )
    assert [(rows[n].lang_pred, rows[n].ambiguous) for n in range(60)] == [
        (lang, False) for lang in langs[100:]
    ]
    assert rows[60].ambiguous and rows[61].lang_pred == "cc"
    assert {(rows[n].lang_pred, rows[n].score) for n in (62, 63, 64)} == {("und", 0)}


@pytest.mark.parametrize(("lang", "expected"), [("aa", ("aa", 1)), (None, ("und", 0))])
def test_prediction_is_constant_with_fewer_than_two_languages(spark, lang, expected):
    docs = documents(spark, ["some text"], langs=[lang])
    assert collect_row_counts(
        train_language_model(docs).predict(docs), "lang_pred", "score"
    ) == {expected: 1}


@pytest.mark.parametrize(
    ("n_languages", "wrong_bits"), [(4, 1), (6, 7), (7, 5), (60, 8)]
)
def test_decode_corrects_bit_errors(n_languages, wrong_bits):
    languages = [f"l{n}" for n in range(n_languages)]
    codewords = make_codewords(n_languages)
    margins = 3.0 * codewords
    margins[:, :wrong_bits] *= -1
    decoded = decode(languages, codewords, np.ones(codewords.shape), 0.5, margins)
    assert decoded.field("lang_pred").to_pylist() == languages


def test_windowing_preserves_ngrams_and_text_boundaries(monkeypatch):
    def count_ngrams(texts):
        hashed = char_ngrams.hash_ngrams(texts, (1, 3, 6))
        pairs = (
            pair
            for rows, buckets in hashed
            for pair in zip(rows.tolist(), buckets.tolist())
        )
        return Counter((texts[r], b) for r, b in pairs if b < 2**char_ngrams.HASH_BITS)

    texts = [text for text in EDGE_CASE_TEXTS if text is not None]
    expected = sum((count_ngrams([text]) for text in texts), Counter())
    monkeypatch.setattr(char_ngrams, "WINDOW_CHARS", 7)
    assert count_ngrams(texts) == expected
    assert count_ngrams(["abcd"]).total() == 6 + 4 + 1
