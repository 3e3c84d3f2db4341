"""Test quality metrics against a Python reference, plus rule ordering and short-circuiting."""

from collections import Counter

from pyspark.sql.functions import lit, raise_error

from bestiary.llm.quality_rules import (
    Rule,
    estimate_rules,
    apply_quality_rules,
    filter_by_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    make_random_text,
    split_words,
)
from tests.support import collect_row_counts, get_physical_plan

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return (
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(
            {
                i + n
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for n in range(3)
            }
        ),
    )


def test_metrics_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *("a a a", "a a a a", "a b c x a b c", "ab c d a bc d", "x\n \nx\n \nx\r\nx"),
        *(make_random_text(seed, 60, "ab#<\n  ") for seed in range(30)),
        make_random_text(0, 15_000) * 2,
    ]
    result_df = apply_quality_rules(
        documents(spark, texts).withColumn("n_words", lit("x")), report=METRIC_COLUMNS
    )
    assert collect_row_counts(result_df, "text", *METRIC_COLUMNS) == Counter(
        (t, *compute_expected_metrics(t)) for t in texts
    )
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Exchange")
    )


def test_rules_reject_violations_and_keep_clean_text(spark):
    clean_text = make_random_text(1, 80)
    half_repeated = (
        f"{make_random_text(2, 20)} {make_random_text(3, 40)} {make_random_text(2, 20)}"
    )
    cases = [
        (clean_text, None),
        (make_random_text(0, 50), None),
        (half_repeated, None),
        (make_random_text(0, 49), "too_short"),
        (None, "too_short"),
        (f"{clean_text} {clean_text}", "repeated_phrases"),
        (clean_text.replace(" ", "## "), "symbols"),
        (
            "".join(f"{make_random_text(n, 9)}\nok\nok\n" for n in range(8)),
            "duplicate_lines",
        ),
        (clean_text.upper(), "shouting"),
        (" ".join(map(str, range(100, 180))), "few_letters"),
        (" ".join(word * 6 for word in clean_text.split()), "word_length"),
    ]
    docs = documents(spark, [text for text, _ in cases]).withColumn("kept", lit("mine"))
    results = collect_by_key(apply_quality_rules(docs))
    assert [results[n].rejected_by for n in range(len(cases))] == [
        rule for _, rule in cases
    ]
    duplicated_df = docs.union(docs)
    assert collect_row_counts(filter_by_quality(duplicated_df)) == collect_row_counts(
        duplicated_df.filter("doc_id < 3")
    )


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    rules = [
        Rule("never", lambda get_metric: get_metric("n_words") < 0),
        Rule("costly", lambda get_metric: get_metric("n_repeat_words") == 0),
        Rule("cheap", lambda get_metric: get_metric("n_words") % 4 > 0),
    ]
    docs = documents(
        spark, [make_random_text(n, 20_000 + n) for n in range(16)]
    ).repartition(2)
    estimates = [
        (estimate.rule.name, estimate.rejected_share)
        for estimate in estimate_rules(docs, rules)
    ]
    assert estimates == [("cheap", 0.75), ("costly", 1), ("never", 0)]


def test_rules_short_circuit_after_first_rejection(spark):
    rules = [
        Rule("empty", lambda get_metric: get_metric("n_words") == 0),
        Rule("unreachable", lambda get_metric: raise_error(lit("ran")).cast("boolean")),
    ]
    result_df = apply_quality_rules(documents(spark, ["", None]), rules, sample_rows=0)
    assert collect_row_counts(result_df, "rejected_by") == {("empty",): 2}
