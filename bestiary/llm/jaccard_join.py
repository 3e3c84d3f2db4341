"""Cluster documents by the exact Jaccard similarity of their word shingles.

Documents that provably have no match are pruned, and identical sets are deduplicated. The rest are
partitioned into candidate neighbourhoods, the initial regions of the Voronoi join that finds links.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
)

from bestiary.llm.batches import map_in_arrow
from bestiary.llm.neighborhoods import find_isolated_ids, assign_candidate_regions
from bestiary.llm.shingles import shingle_sets
from bestiary.llm.voronoi import REGION_DOCS, JoinSettings, join_within_regions
from bestiary.operators.hierarchy import components
from bestiary.operators.joins import salted_join
from bestiary.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def jaccard_join(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = True,
    region_docs: int = REGION_DOCS,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Each output row has the integer ``doc_id``, ``n_shingles``, the smallest id in its connected
    component as ``component_id`` and, with ``count_links``, its number of matches as ``n_links``.
    Counting is quadratic in the size of a near-duplicate cluster, so disable it unless needed.

    Sets come from ``shingle_sets`` over the full text. Comparison uses integer arithmetic, so the
    threshold is inclusive and results are exact barring 64-bit hash collisions. Null and blank
    texts never match. Rows with a null id are dropped, and duplicate ids are deduplicated by
    keeping the lexicographically greatest text. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "Shingles need a word or more, and the threshold must lie in (0, 1]"
        )
    settings = JoinSettings(
        Fraction(threshold).limit_denominator(), count_links, region_docs
    )
    texts_df = docs_df.select(col("doc_id").cast("bigint"), "text").filter(
        isnotnull("doc_id")
    )

    with _enable_shuffle_cleanup(docs_df.sparkSession):
        shingled_df = materialize(
            _build_shingle_sets(texts_df, shingle_words, settings.threshold)
        )
        candidates_df = shingled_df.filter(isnotnull("fingerprint"))
        unique_sets_df = materialize(
            candidates_df.groupBy("fingerprint").agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
                first("n_shingles").alias("size"),
                first("shingles").alias("shingles"),
            )
        )
        region_sets_df = materialize(
            unique_sets_df.join(
                assign_candidate_regions(unique_sets_df, settings.threshold), "doc_id"
            )
        )
        links_df = materialize(join_within_regions(region_sets_df, settings))
        components_df = components(links_df).toDF("doc_id", "component")

    link_counts_df = links_df.groupBy(col("node").alias("doc_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    linked_df = unique_sets_df.join(components_df, "doc_id", "left").join(
        link_counts_df, "doc_id", "left"
    )
    set_components_df = linked_df.select(
        "fingerprint",
        coalesce("component", "doc_id").alias("component_id"),
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    members_df = candidates_df.select("doc_id", "n_shingles", "fingerprint")
    isolated_df = shingled_df.filter(isnull("fingerprint"))
    result_df = (
        salted_join(members_df, set_components_df, on="fingerprint")
        .drop("fingerprint")
        .union(isolated_df.select("doc_id", "n_shingles", "doc_id", lit(0)))
    )
    return result_df if count_links else result_df.drop("n_links")


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one row (the smallest id) per ``jaccard_join`` component, plus all null-id rows."""
    components_df = jaccard_join(docs_df, shingle_words, threshold, count_links=False)
    canonical_ids_df = components_df.filter("doc_id = component_id").select("doc_id")
    by_doc_id = docs_df.select("doc_id", struct("*").alias("row")).groupBy("doc_id")
    max_text_row = max_by("row", struct("row.text")).alias("row")
    deduplicated_df = (
        by_doc_id.agg(max_text_row)
        .join(canonical_ids_df, "doc_id", "left_semi")
        .select("row.*")
    )
    return deduplicated_df.union(docs_df.filter(isnull("doc_id")))


def _build_shingle_sets(
    texts_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute ``n_shingles`` per document, plus the set and fingerprint of each match candidate."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"], width)
            packed_sets = [
                shingles.tobytes() if len(shingles) and not is_isolated else None
                for shingles, is_isolated in zip(sets, batch["is_alone"].to_pylist())
            ]
            fingerprints = [
                packed and xxhash.xxh3_128_digest(packed) for packed in packed_sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "shingles": pa.array(packed_sets, pa.binary()),
                }
            )

    isolated_df = materialize(find_isolated_ids(texts_df, width, threshold))
    deduplicated_df = texts_df.groupBy("doc_id").agg(
        F.max("text").alias("text"), count("*").alias("n_rows")
    )
    flagged_df = deduplicated_df.join(
        isolated_df.withColumn("is_isolated", lit(True)), "doc_id", "left"
    )
    is_isolated = (col("is_isolated") & (col("n_rows") == 1)).alias("is_alone")
    schema = "doc_id bigint, n_shingles bigint, fingerprint binary, shingles binary"
    return map_in_arrow(
        flagged_df.select("doc_id", "text", is_isolated), shingle_batches, schema
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files once its result is written to shared storage."""
    original_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, original_value)
