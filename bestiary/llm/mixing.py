"""Block-level sampling of sources to match target mixture weights.

Each source's words are concatenated and split into fixed-size blocks. Each output shard samples
how many of its slots to allocate to each source, and a source's nth slot across all shards gets
the nth block in a pseudorandom permutation of its blocks. Planning uses only word counts; the text
is joined in on demand.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from bestiary.llm.batches import concat_ranges, splitmix64
from bestiary.llm.columns import (
    SPACE,
    WORD,
    document_key,
    let,
    match_count,
    text_or_empty,
    words,
)
from bestiary.operators.frames import create_literal_df
from bestiary.operators.ordering import top_per_group
from bestiary.sources.scratch import materialize

BLOCK_WORDS = 256
SHARD_BLOCKS = 4096
MAX_EPOCHS = 3
MAX_SOURCES = 100_000

_FEISTEL_STEPS = 4
_SLOT_COLUMNS = (
    "shard bigint, slot bigint, source_index bigint, epoch bigint, block bigint"
)


@dataclass(frozen=True)
class Mix:
    """A sampling plan for mixing ``docs``.

    ``placed`` holds each document's word offset within its source. ``pieces`` has one row per
    (slot, document) pair where the slot's block overlaps the document.
    """

    docs: DataFrame
    placed: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``size``, words ``taken``, and source size and ``target`` for each document."""
        sampled_counts = self.pieces.groupBy("document").agg(
            F.sum("n_words").alias("taken")
        )
        return self.placed.join(sampled_counts, "document", "left").select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "document.source",
        )

    def blocks(self) -> DataFrame:
        """Return the sampled blocks, with ``source`` and ``words`` per ``shard`` and ``slot``."""
        piece = struct("first_word", "n_words", "shard", "slot", "offset")
        pieces_by_doc = self.pieces.groupBy("document").agg(
            collect_list(piece).alias("pieces")
        )

        def attach_words(tokens: Column) -> Column:
            return transform(
                "pieces", lambda p: p.withField("words", _slice_words(tokens, p))
            )

        piece_cols = inline(let(words(col("row.text")), attach_words))
        slices = (
            self._rows()
            .join(pieces_by_doc, "document")
            .select("document.source", piece_cols)
        )
        sorted_words = sort_array(collect_list(struct("offset", "words")))["words"]
        return slices.groupBy("shard", "slot", "source").agg(
            flatten(sorted_words).alias("words")
        )

    def documents(self) -> DataFrame:
        """Return the mix as ``docs`` rows, one per document and epoch in which it is sampled.

        Fully sampled documents are unchanged. Partially sampled documents keep only the sampled
        words, each with its trailing whitespace.
        """
        piece = struct("first_word", "n_words")
        pieces_by_doc_epoch = self.pieces.groupBy("document", "epoch").agg(
            sort_array(collect_list(piece)).alias("pieces"),
            (F.sum("n_words") == F.max("size")).alias("is_whole"),
        )

        def build_excerpt(tokens: Column) -> Column:
            slices = transform("pieces", lambda p: _slice_words(tokens, p))
            return array_join(flatten(slices), "")

        sampled_docs = self._rows().join(pieces_by_doc_epoch, "document")
        excerpt = let(
            regexp_extract_all("row.text", lit(f"{WORD}{SPACE}*"), 0), build_excerpt
        )
        text = when(col("is_whole"), col("row.text")).otherwise(excerpt)
        return sampled_docs.select(inline(array(col("row").withField("text", text))))

    def _rows(self) -> DataFrame:
        """Return one ``row`` struct per ``document`` key, deduplicating before the shuffle."""
        keyed_df = self.docs.select(
            _document_source_key().alias("document"), struct("*").alias("row")
        )
        return top_per_group(keyed_df, ["document"], ["document"], 1)


def mix_sources(
    docs: DataFrame,
    weight_fn: Callable[[list[str | None]], Sequence[float]],
    fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``fraction`` times the word count of ``docs``, split across sources by weight.

    ``weight_fn`` receives the distinct ``source`` values sorted by code point, nulls last, and
    returns their weights. More than ``MAX_SOURCES`` sources raises ``ValueError``. Each source
    meets its target to within half a block. Blocks are sampled without replacement in each epoch,
    for at most ``max_epochs`` epochs per source. Only a source's last block can be partial. The
    result is deterministic for the same rows and ``seed``.

    A null ``source`` is treated as its own source. Null and empty texts have size 0 and are never
    sampled. Rows are deduplicated on ``doc_id``, ``source`` and ``text``.
    """
    spark = docs.sparkSession
    word_count = match_count(text_or_empty(), WORD).alias("size")
    doc_sizes = materialize(
        docs.select(_document_source_key().alias("document"), word_count).distinct()
    )
    totals = (
        doc_sizes.groupBy("document.source")
        .sum("size")
        .orderBy(asc_nulls_last("source"))
    )
    size_by_source = dict(totals.take(MAX_SOURCES + 1))
    if len(size_by_source) > MAX_SOURCES:
        raise ValueError(
            f"Cannot weigh more than {MAX_SOURCES} sources; group them first"
        )

    names = list(size_by_source)
    sizes = list(size_by_source.values())
    targets = compute_capped_targets(sizes, weight_fn(names), fraction, max_epochs)
    sources = create_literal_df(
        spark,
        zip(names, range(len(names)), sizes, targets),
        "name string, source_index bigint, source_size bigint, target double",
    )
    doc_offsets = _assign_word_offsets(doc_sizes, sources)

    quotas = [_block_quota(*pair, block_words) for pair in zip(sizes, targets)]
    fill_fn = partial(
        _fill_shards, np.array(sizes), np.array(quotas), block_words, shard_blocks, seed
    )
    slots = spark.range(-(-sum(quotas) // shard_blocks)).mapInArrow(
        fill_fn, _SLOT_COLUMNS
    )
    # Force a sort-merge join: Spark estimates one row per shard and would broadcast all the slots.
    pieces = _split_into_blocks(doc_offsets, block_words).join(
        slots.hint("merge"), ["source_index", "block"]
    )
    return Mix(docs, doc_offsets, pieces)


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], fraction: float, max_epochs: int
) -> list[float]:
    """Allocate the word budget by weight, redistributing any excess over ``max_epochs``."""
    if len(weights) != len(sizes) or any(weight < 0 for weight in weights):
        raise ValueError("Each source needs one weight, of 0 or more")
    nonzero_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    budget = Fraction(fraction) * sum(sizes)
    remaining_weight = sum(nonzero_weights.values())
    targets = [0.0] * len(sizes)
    for source in sorted(nonzero_weights, key=lambda i: sizes[i] / nonzero_weights[i]):
        target = min(
            budget * nonzero_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source] = float(target)
        budget -= target
        remaining_weight -= nonzero_weights[source]
    return targets


def draw_source_counts(
    quotas: np.ndarray, shard: int, shard_blocks: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's slot count in ``shard`` and its total over all preceding shards.

    The shard range is bisected repeatedly. Counts for the left half are a multinomial sample
    weighted by each source's remaining quota for the range, so counts across all shards sum exactly
    to the quotas. Each shard recomputes only the samples on its own bisection path, so tasks need
    no coordination.
    """
    counts, offsets = quotas, np.zeros_like(quotas)
    low = 0
    high = -(-int(quotas.sum()) // shard_blocks)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_counts = np.zeros_like(counts)
        while unfilled := (middle - low) * shard_blocks - left_counts.sum():
            remaining = counts - left_counts
            left_counts += np.minimum(
                rng.multinomial(unfilled, remaining / remaining.sum()), remaining
            )
        if shard < middle:
            counts, high = left_counts, middle
        else:
            counts = counts - left_counts
            offsets = offsets + left_counts
            low = middle
    return counts, offsets


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for step in range(_FEISTEL_STEPS):
            left, right = right, left ^ (
                splitmix64(splitmix64(keys[pending] + step) + right) & mask
            )
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _document_source_key() -> Column:
    return document_key().withField("source", col("source").cast("string"))


def _slice_words(tokens: Column, piece: Column) -> Column:
    return F.slice(tokens, piece["first_word"] + 1, piece["n_words"])


def _assign_word_offsets(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Order each source's documents pseudorandomly and add their starting word ``offset``.

    Cumulative sums are computed per range partition, so a source can span any number of tasks.
    Materializing the partitions pins their boundaries; the offsets do not depend on where they fall.
    """
    sort_cols = xxhash64("document"), col("document")
    joined = doc_sizes.join(
        broadcast(sources), col("document.source").eqNullSafe(col("name"))
    )
    partitioned = joined.drop("name").repartitionByRange("source_index", *sort_cols)
    partitioned = materialize(partitioned.withColumn("range", spark_partition_id()))

    def exclusive_cumsum(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    keys = ["source_index", "range"]
    start = exclusive_cumsum(Window.partitionBy("source_index").orderBy("range")).alias(
        "start"
    )
    range_starts = (
        partitioned.groupBy(keys).agg(F.sum("size").alias("size")).select(*keys, start)
    )
    offset = col("start") + exclusive_cumsum(
        Window.partitionBy(keys).orderBy(*sort_cols)
    )
    # Safe to broadcast: at most one row per source plus one per partition.
    doc_offsets = partitioned.join(broadcast(range_starts), keys).withColumn(
        "offset", offset
    )
    return doc_offsets.drop("range", "start")


def _split_into_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Explode each document into one row per ``block``, with ``first_word`` and ``n_words``."""
    doc_start = col("offset")
    doc_end = col("offset") + col("size")
    blocks = expr(
        f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
    )
    overlap_start = greatest(doc_start, col("block") * block_words)
    overlap_end = least(doc_end, (col("block") + 1) * block_words)
    return (
        doc_offsets.filter("size > 0")
        .select(
            "document", "size", "offset", "source_index", explode(blocks).alias("block")
        )
        .withColumn("first_word", (overlap_start - doc_start).cast("int"))
        .withColumn("n_words", (overlap_end - overlap_start).cast("int"))
    )


def _block_quota(size: int, target: float, block_words: int) -> int:
    """Return the block count closest to ``target`` words. An epoch's last block may be partial."""
    if not size:
        return 0
    epochs, remainder = divmod(target, size)
    per_epoch = -(-size // block_words)
    n_full = min(round(remainder / block_words), size // block_words)
    extra_blocks = (
        per_epoch
        if size - remainder < abs(remainder - n_full * block_words)
        else n_full
    )
    return int(epochs) * per_epoch + extra_blocks


def _fill_shards(
    sizes: np.ndarray,
    quotas: np.ndarray,
    block_words: int,
    shard_blocks: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        counts, offsets = draw_source_counts(quotas, shard, shard_blocks, seed)
        source = np.repeat(np.arange(len(counts)), counts)
        epoch, block = np.divmod(
            concat_ranges(offsets, counts), -(-sizes[source] // block_words)
        )
        keys = splitmix64(
            splitmix64(splitmix64(source) + seed) + epoch.astype(np.uint64)
        )
        full_blocks = sizes[source] // block_words
        is_full = block < full_blocks
        block[is_full] = permute(block[is_full], full_blocks[is_full], keys[is_full])
        slot = np.random.default_rng([seed, shard, shard]).permutation(len(source))
        columns = [np.full(len(source), shard), slot, source, epoch, block]
        yield pa.record_batch(
            columns, ["shard", "slot", "source_index", "epoch", "block"]
        )
