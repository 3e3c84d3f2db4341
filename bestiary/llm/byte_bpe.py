"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import re
from base64 import b64decode
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from bestiary.llm.batches import from_list_array, map_batches, to_list_array
from bestiary.llm.columns import text_or_empty, with_struct_fields

# Pre-tokenization pattern used by GPT-2 and compatible vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# No match or lookahead of SPLIT_PATTERN crosses from non-whitespace into whitespace.
SAFE_BOUNDARY = r"(?<=\S)[\x20\x09-\x0D]"

CHUNK_CHARS = 1 << 15


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge ranks, split pattern, and chunk boundary pattern that preserves tokenization."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN
    safe_boundary: str = SAFE_BOUNDARY

    @classmethod
    def from_file(cls, rank_file: str, **patterns: str) -> "Vocabulary":
        """Load a driver-local file with one Base64 token and its rank per line."""
        lines = map(
            bytes.split, filter(None, Path(rank_file).read_bytes().splitlines())
        )
        return cls({b64decode(token): int(rank) for token, rank in lines}, **patterns)

    def encoding(self, pattern: str | None = None) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local",
            pat_str=pattern or self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without truncation or special tokens.

    Long texts are encoded in chunks of about ``chunk_chars``, which does not affect the ids. Null
    and empty texts produce an empty array. Each row is encoded independently, duplicates included.
    """
    encoder_factory = partial(_make_encoder, vocabulary, chunk_chars)
    token_ids = map_batches(
        docs_df.sparkSession, text_or_empty(), encoder_factory, "array<int>"
    )
    return with_struct_fields(docs_df, struct(token_ids.alias("token_ids")))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may not be valid UTF-8.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    decoder_factory = partial(_make_decoder, vocabulary)
    decoded = map_batches(df.sparkSession, col("token_ids"), decoder_factory, "binary")
    return df.withColumn("decoded", decoded)


def pack_token_ids(spark: SparkSession, token_ids: Column) -> Column:
    """Serialize token ids as little-endian uint32, the layout that training loaders memory-map."""

    def pack(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [ids.astype("<u4").tobytes() for ids in from_list_array(id_lists)],
            pa.binary(),
        )

    return map_batches(spark, token_ids, lambda: pack, "binary")


def _make_encoder(
    vocabulary: Vocabulary, chunk_chars: int
) -> Callable[[pa.Array], pa.Array]:
    encoding = vocabulary.encoding()
    boundary = re.compile(vocabulary.safe_boundary)
    get_unsplit_encoding = cache(lambda: vocabulary.encoding("(?s).+"))

    def encode_chunk(chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * chunk_chars:
            return encoding.encode_to_numpy(chunk, disallowed_special=())
        # tiktoken's regex engine overflows its stack on a very long run without a boundary.
        matches = regex.finditer(vocabulary.pattern, chunk)
        return np.fromiter(
            (i for m in matches for i in get_unsplit_encoding().encode_ordinary(m[0])),
            np.uint32,
        )

    def encode_text(text: str) -> np.ndarray:
        return np.concatenate(
            [
                encode_chunk(chunk)
                for chunk in _split_into_chunks(text, boundary, chunk_chars)
            ]
        )

    return lambda texts: to_list_array(
        [encode_text(text) for text in texts.to_pylist()], np.int32
    )


def _split_into_chunks(
    text: str, boundary: re.Pattern, chunk_chars: int
) -> Iterator[str]:
    start = 0
    while match := boundary.search(text, start + chunk_chars):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    encoding = vocabulary.encoding()

    def decode_ids(ids: pa.ListScalar) -> bytes | None:
        if not ids.is_valid or ids.values.null_count:
            return None
        try:
            return encoding.decode_bytes(ids.values.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None

    return lambda id_lists: pa.array(map(decode_ids, id_lists), pa.binary())
