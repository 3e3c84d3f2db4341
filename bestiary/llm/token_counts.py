"""Count BPE tokens without materializing the token sequences."""

import json
import re
from collections.abc import Callable, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from bestiary.llm.batches import map_batches
from bestiary.llm.byte_bpe import SPLIT_PATTERN
from bestiary.llm.columns import text_or_empty

CACHED_WORDS = 650_000
LONGEST_CACHED_WORD = 64

# A word with its leading whitespace. Split only where a space follows a non-whitespace character,
# since no byte-level normalizer or pre-tokenizer merges across that boundary.
_SPACED_WORD = r"(?s).[^ ]*+(?:(?<=\s) [^ ]*+)*+"

# Latin text without combining marks, which every Unicode version and regex engine treats alike.
_PLAIN_WORD = r"[\t\n\r\x20-\x7e\xa1-\u024f]+"

# Byte-to-Unicode mapping for byte-level vocabularies: visible Latin-1 bytes map to themselves,
# and the remaining bytes map to code points starting at U+0100.
_INVISIBLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = [
    chr(0x100 + _INVISIBLE.index(n) if n in _INVISIBLE else n) for n in range(256)
]

_SUPPORTED_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``: the length of each whole ``text`` under a byte-level BPE vocabulary.

    ``tokenizer_file`` is a JSON file of the tokenizers library, on the submitting machine. The
    count equals that library's, without added begin or end tokens; the string of a special token
    inside a text counts as one. Null and empty texts count 0. Each row is counted on its own,
    repeats included, and nothing is shuffled.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_byte_level_bpe(json.loads(tokenizer_json))

    def make_counter() -> Callable[[pa.Array], pa.Array]:
        return _TokenCounter(tokenizer_json).batch_function()

    counts = map_batches(docs.sparkSession, text_or_empty(), make_counter, "bigint")
    return docs.withColumn("n_tokens", counts)


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to ``symbols``, lowest rank first and leftmost on ties.

    Symbols are kept in a doubly linked list, and mergeable adjacent pairs in a min-heap. Stale
    heap entries are skipped when popped, so n symbols take O(n log n) steps.
    """
    symbols = [None, *symbols, None]
    size, n_merges = len(symbols), 0
    prev_index = list(range(-1, size - 1))
    next_index = list(range(1, size + 1))
    pair_ranks = list(map(ranks.get, pairwise(symbols)))
    heap = [
        rank * size + left for left, rank in enumerate(pair_ranks) if rank is not None
    ]
    heapify(heap)
    while heap:
        rank, left = divmod(heappop(heap), size)
        if pair_ranks[left] != rank:
            continue
        previous = prev_index[left]
        right = next_index[left]
        following = next_index[left] = next_index[right]
        prev_index[following], pair_ranks[right] = left, None
        merged = symbols[left] = symbols[left] + symbols[right]
        n_merges += 1
        rank = pair_ranks[previous] = ranks.get((symbols[previous], merged))
        if rank is not None:
            heappush(heap, rank * size + previous)
        rank = pair_ranks[left] = ranks.get((merged, symbols[following]))
        if rank is not None:
            heappush(heap, rank * size + left)
    return n_merges


class _BoundedCache(dict):
    """Bounded memoization cache keyed by word. A cache hit is a plain dict lookup."""

    def __init__(self, compute: Callable[[str], int]):
        super().__init__()
        self._compute = compute

    def __missing__(self, word: str) -> int:
        count = self._compute(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= LONGEST_CACHED_WORD:
            self[word] = count
        return count


class _TokenCounter:
    """Counts tokens word by word, caching the counts of words and their pre-tokenized pieces."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._split_plain = _make_plain_splitter(config)
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        self._ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(config["model"]["merges"])
        }
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )

    def batch_function(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that counts the tokens of each text in a batch.

        The caches live only as long as the returned function.
        """
        find_words = re.compile(_SPACED_WORD).findall
        is_plain = re.compile(_PLAIN_WORD).fullmatch
        get_piece_length = _BoundedCache(self._plain_length).__getitem__

        def count_word_tokens(word: str) -> int:
            if is_plain(word):
                return sum(map(get_piece_length, self._split_plain(word)))
            return self._any_length(word)

        get_word_length = _BoundedCache(count_word_tokens).__getitem__

        def count_text_tokens(text: str) -> int:
            parts = self._specials.split(text)
            return (
                sum(sum(map(get_word_length, find_words(p))) for p in parts)
                + len(parts)
                - 1
            )

        return lambda texts: pa.array(
            map(count_text_tokens, texts.to_pylist()), pa.int64()
        )

    def _any_length(self, word: str) -> int:
        pieces = self._pre_tokenize(self._normalize(word))
        return sum(self._merged_length(list(piece)) for piece, _ in pieces)

    def _plain_length(self, piece: str) -> int:
        return self._merged_length([_BYTE_SYMBOLS[byte] for byte in piece.encode()])

    def _merged_length(self, symbols: list[str]) -> int:
        symbols[-1] += self._word_end
        return len(symbols) - count_merges(symbols, self._ranks)


def _make_plain_splitter(config: dict) -> Callable[[str], list[str]]:
    """Build a fast path for normalizing and pre-tokenizing words that match ``_PLAIN_WORD``.

    It splits words the same way as ``tokenizers`` but skips the expensive offset tracking.
    """
    normalizers = [
        (
            str.lower
            if step["type"] == "Lowercase"
            else partial(re.compile(step["pattern"]["Regex"]).sub, step["content"])
        )
        for step in _get_component_steps(config["normalizer"], "normalizers")
        if step["type"] != "NFC"
    ]
    first = _get_component_steps(config["pre_tokenizer"], "pretokenizers")[0]
    pattern = regex.compile(
        first["pattern"]["Regex"] if "pattern" in first else SPLIT_PATTERN
    )

    def split(word: str) -> list[str]:
        for normalize in normalizers:
            word = normalize(word)
        return pattern.findall(word)

    return split


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _require_byte_level_bpe(config: dict) -> None:
    """Reject tokenizer configs whose per-word token counts may not sum to the text's count."""
    match config["model"].get("type"), _get_component_steps(
        config["pre_tokenizer"], "pretokenizers"
    ):
        case "BPE", [
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        ] | [
            {
                "type": "Split",
                "pattern": {"Regex": _},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            unsupported = [
                name for name in _UNSUPPORTED_MODEL_OPTIONS if config["model"].get(name)
            ]
        case _:
            raise ValueError(
                "Only byte-level BPE with one split pattern can be counted"
            )
    for token in config["added_tokens"]:
        unsupported += [name for name in _UNSUPPORTED_TOKEN_OPTIONS if token.get(name)]
    for step in _get_component_steps(config["normalizer"], "normalizers"):
        unsupported += [] if step in _SUPPORTED_NORMALIZERS else [step["type"]]
    if unsupported:
        raise ValueError(
            f"Cannot count tokens under the options {sorted(set(unsupported))}"
        )
