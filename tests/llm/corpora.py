"""Small test corpora. All texts are synthetic."""

import random
import re

from bestiary.operators.frames import create_literal_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words\n",
    "it's  they'll   we've\n\n\n 12345 ... x",
    "é ́ İSTANBUL ΟΔΟΣ Straße ǅ",
    "日本語のテキスト 🙂👩‍👩‍👧 ﻿mark",
    "no break   em\x1c \x85 next\x00nul",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext",
]


def documents(spark, texts, sources=None, langs=None, ids=None):
    """Create a documents DataFrame. Ids default to a sequence starting at 0."""
    rows = [
        (
            ids[index] if ids else index,
            text,
            langs[index] if langs else "en",
            sources[index] if sources else "web",
            None if text is None else len(text),
        )
        for index, text in enumerate(texts)
    ]
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA)


def make_random_text(seed, n_words, alphabet="abcdefghiklmnoprstu"):
    """Generate a text of random words that rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with `n_edits` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = make_random_text(rng.random(), 1)
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_by_key(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
