"""Test secret detection against Python regexes, plus secret classification and redaction."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from bestiary.llm.secret_scan import ASSIGNMENT, redact_secrets, scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    make_random_text,
)
from tests.support import collect_row_counts, get_physical_plan

# All credentials in this file are fake test values.
AWS_ACCESS_KEY = "AKIA" + "Q7W2E9R4T6Y1U3I5"
HEX_STRING = "0f1e2d3c4b5a6978"
GITHUB_TOKEN = "ghp_" + "Zy9Xw8Vu7Ts6Rq5Po4Nm3Lk"


def find_expected_spans(text):
    rules = [
        ("assign", ASSIGNMENT, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_python_regexes(spark):
    fragments = ["Token", "API_KEY", "secret", "=", ": ", '"', " ", "🙂", "AKIA"]
    fragments += [AWS_ACCESS_KEY, HEX_STRING, HEX_STRING[1:]]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(random.Random(seed).choices(fragments, k=25)) for seed in range(80)),
        f"token=secret: {HEX_STRING}",
        f"{make_random_text(0, 20_000)} " + f"é {HEX_STRING} " * 2000,
    ]
    docs_df = documents(spark, texts).withColumns(
        {"secrets": lit(1), "document": lit(2)}
    )
    scanned_df = scan_secrets(docs_df.union(docs_df), "doc_id", "source")
    assert sorted(scanned_df.columns) == sorted(docs_df.columns)
    rows = scanned_df.collect()
    assert len(rows) == 2 * len(texts) and "Python" not in get_physical_plan(scanned_df)
    for row in rows:
        assert [(s.kind, s.start, s.end) for s in row.secrets] == find_expected_spans(
            row.text
        )


def test_verdicts_depend_on_owner_count(spark, as_if_large):
    records = [
        *((f"{AWS_ACCESS_KEY} {GITHUB_TOKEN}", f"owner{n % 3}") for n in range(30)),
        *[(f"{HEX_STRING} {GITHUB_TOKEN}x", "solo")] * 6,
        (f"{HEX_STRING}1", "solo"),
        (f"{HEX_STRING}1", None),
        ("password=changeme-right-now", None),
    ]
    texts, sources = zip(*records)
    rows = collect_by_key(
        scan_secrets(documents(spark, texts, sources), "doc_id", "source")
    )

    def get_verdicts(doc_id):
        return [
            (s.kind, s.verdict, s.n_repositories, s.n_owners)
            for s in rows[doc_id].secrets
        ]

    assert get_verdicts(0) == [("access", "example", 30, 3)]
    assert get_verdicts(30) == [("hex", "live", 6, 1), ("service", "live", 6, 1)]
    assert get_verdicts(37) == [("hex", "shared", 2, 2)]
    assert get_verdicts(38) == [("assign", "placeholder", 1, 1)]


def test_redaction_merges_overlapping_spans_and_skips_examples(spark):
    cases = [
        (
            f"🙂 token={HEX_STRING}x{HEX_STRING} ﻿and {HEX_STRING}﻿",
            "🙂 [SECRET] ﻿and [SECRET]﻿",
        ),
        (f"{GITHUB_TOKEN} https://me:Xk29vbQ7pz@host", "[SECRET] https[SECRET]host"),
        *((text, text) for text in (None, "", "clean", *[AWS_ACCESS_KEY] * 5)),
    ]
    texts, expected = zip(*cases)
    docs_df = documents(spark, texts, list("abcdefghij"), ids=[None, None, *range(8)])
    redacted_df = redact_secrets(
        docs_df.withColumn("owner", lit("mine")), "doc_id", "source"
    )
    assert redacted_df.columns == [*docs_df.columns, "owner"]
    assert collect_row_counts(redacted_df, "text", "owner") == Counter(
        (text, "mine") for text in expected
    )


def test_redacts_token_leaked_to_second_owner(spark):
    docs_df = documents(spark, [f"use {GITHUB_TOKEN}"] * 2, ["author", "fork"])
    assert collect_row_counts(redact_secrets(docs_df, "doc_id", "source"), "text") == {
        ("use [SECRET]",): 2
    }
