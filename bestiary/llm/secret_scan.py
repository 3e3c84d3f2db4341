"""Credential scanning that uses frequency across owners to distinguish secrets from examples.

A value shared by many unrelated owners is assumed to be copied from documentation. A random-looking
value with a single owner is probably live. The scan is pure Spark SQL, and extracted values are
hashed before they leave the task that found them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    flatten,
    inline,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from bestiary.functions.logic import any_of
from bestiary.llm.columns import document_key, let, text_or_empty
from bestiary.operators.joins import salted_join
from bestiary.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A detector for one kind of secret, using leftmost non-overlapping Java regex matches.

    The span covers the full match of ``pattern``, and the value is capture group ``value_group``.
    Matches with a value shorter than ``min_length`` are dropped. A ``speculative`` detector does
    not report matches classified as examples or placeholders.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 0
    speculative: bool = False


ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_DETECTORS = (
    Detector("assign", ASSIGNMENT, value_group=2, min_length=12),
    Detector("access", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16,}"),
)

# Documented formats for service tokens, JWTs, passwords in URLs and private keys.
SERVICE_TOKEN = r"(?<![\w-])(?:gh[pousr]_|xox[abprs]-|sk[-_]|AIza)[\w-]{20,}"
WEB_TOKEN = r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"
URL_PASSWORD = r"://[^\s:/@]++:([^\s/@]++)@"
PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]+)"
DETECTORS = (
    *BASE_DETECTORS,
    Detector("service", SERVICE_TOKEN, speculative=True),
    Detector("jwt", WEB_TOKEN, speculative=True),
    Detector("url", URL_PASSWORD, value_group=1, min_length=8, speculative=True),
    Detector("key", PRIVATE_KEY, value_group=1, min_length=40, speculative=True),
)

# A value is classified as an example when it meets both of these thresholds.
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 5

PLACEHOLDER = "(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|xxxx"
MIN_DISTINCT_CHARS = 6


def scan_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    detectors: Sequence[Detector] = DETECTORS,
    min_example_owners: int = EXAMPLE_OWNERS,
    min_example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Scan each full ``text`` and add a ``secrets`` array of spans, sorted by start, then detector.

    Each span has a ``kind``, zero-based ``start`` and exclusive ``end`` offsets in code points, the
    ``n_repositories`` and ``n_owners`` counts for its value across ``docs``, and a ``verdict``:

    - ``example``: meets both ``min_example_owners`` and ``min_example_repositories``;
    - ``placeholder``: contains a placeholder keyword or has too few distinct characters;
    - ``shared``: looks real and has multiple owners, for example after a leak or a fork;
    - ``live``: looks real and has a single owner.

    ``repository`` and ``owner`` are column names. Null counts as a distinct owner, or as a distinct
    repository within its owner. Null and empty texts have no spans. Duplicate rows all receive
    their spans but are counted once.
    """
    ownership_cols = col(repository).alias("repository"), col(owner).alias("owner")
    match_array = flatten(
        array(*(_extract_matches(d, rank) for rank, d in enumerate(detectors)))
    )
    matches = materialize(
        docs.select(
            document_key().alias("document"), *ownership_cols, inline(match_array)
        )
    )

    verdict = (
        when(
            (col("n_owners") >= min_example_owners)
            & (col("n_repositories") >= min_example_repositories),
            "example",
        )
        .when(~col("looks_real"), "placeholder")
        .when(col("n_owners") > 1, "shared")
        .otherwise("live")
    )
    enriched_df = salted_join(
        _locate_matches(matches),
        _count_owners_per_value(matches),
        on="value",
        keys_like=matches,
    )
    is_reported = ~col("speculative") | col("verdict").isin("live", "shared")
    findings = enriched_df.withColumn("verdict", verdict).filter(is_reported)
    span = struct(
        "start", "rank", "end", "kind", "verdict", "n_repositories", "n_owners"
    )
    sorted_spans = transform(
        sort_array(collect_list(span)), lambda s: s.dropFields("rank")
    )
    spans = (
        findings.groupBy("document").agg(sorted_spans.alias("secrets")).alias("spans")
    )

    keyed_df = docs.withColumn("secrets", document_key()).alias("docs")
    joined = keyed_df.join(spans, col("docs.secrets") == col("spans.document"), "left")
    secrets = coalesce("spans.secrets", array()).alias("secrets")
    return joined.select("docs.*", secrets).drop(keyed_df["secrets"])


def redact_secrets(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Redact ``scan_secrets`` findings in ``text``, except examples. All other data is unchanged.

    Rows with no matches cannot affect any verdict, so they bypass the shuffle.
    """
    has_match = any_of(
        text_or_empty().rlike(detector.pattern) for detector in DETECTORS
    )
    candidates = materialize(docs.filter(has_match))
    ownership_cols = col(repository).alias("repository"), col(owner).alias("owner")
    scan_input = candidates.select(
        "doc_id", "text", *ownership_cols, struct("*").alias("row")
    )
    sensitive_spans = F.filter("secrets", lambda span: span["verdict"] != "example")
    masked_row = (
        col("row").withField("text", redact(col("text"), sensitive_spans)).alias("row")
    )
    redacted = (
        scan_secrets(scan_input, "repository", "owner")
        .select(masked_row)
        .select("row.*")
    )
    return docs.filter(~has_match).union(redacted)


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace ``spans`` in ``text`` with ``mask``, merging overlaps. Spans must be sorted by start."""

    def mask_spans(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            with_bom = concat(unhex(lit("0000FEFF")), segment)
            return when(start <= end, decode(with_bom, "UTF-32"))

        # With starts and ends sorted separately, each gap runs from the nth end to the next start.
        ends = concat(array(lit(0)), sort_array(spans["end"]))
        starts = concat(spans["start"], array(length(text)))
        return array_join(zip_with(ends, starts, slice_text), mask)

    # A fixed-width encoding allows slicing by offset without scanning the preceding characters.
    return when(size(spans) > 0, let(encode(text, "UTF-32"), mask_spans)).otherwise(
        text
    )


def _extract_matches(detector: Detector, rank: int) -> Column:
    """Extract a row's matches, with hashed values and end offsets relative to the previous end."""
    text = col("text")
    pattern = lit(detector.pattern)

    def to_struct(match: Column, index: Column) -> Column:
        value = match["value"]
        has_enough_distinct = (
            size(array_distinct(split(value, ""))) >= MIN_DISTINCT_CHARS
        )
        return struct(
            lit(rank).alias("rank"),
            lit(detector.kind).alias("kind"),
            lit(detector.speculative).alias("speculative"),
            index.alias("index"),
            (length(match["gap"]) + length(match["whole"])).alias("advance"),
            length(match["whole"]).alias("length"),
            when(length(value) >= detector.min_length, sha2(value, 256)).alias("value"),
            (has_enough_distinct & ~value.rlike(PLACEHOLDER)).alias("looks_real"),
        )

    parts = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, detector.value_group).alias("value"),
    )
    matches = transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()), to_struct
    )
    return when(text.rlike(detector.pattern), matches).otherwise(array())


def _locate_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate matches per document, add ``start`` and ``end``, and drop too-short values."""
    match_window = Window.partitionBy("document", "rank").orderBy("index")
    return (
        matches.drop("repository", "owner")
        .distinct()
        .withColumn("end", F.sum("advance").over(match_window).cast("int"))
        .withColumn("start", col("end") - col("length"))
        .filter(isnotnull("value"))
    )


def _count_owners_per_value(matches: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per value, aggregating in stages to avoid skew."""
    repositories = matches.filter(isnotnull("value")).select(
        "value", "owner", "repository"
    )
    repos_per_owner = repositories.distinct().groupBy("value", "owner").count()
    return repos_per_owner.groupBy("value").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )
