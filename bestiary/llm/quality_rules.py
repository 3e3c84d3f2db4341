"""Heuristic quality filters, run as a cascade that short-circuits on the first failed rule.

All rules are row-level Spark SQL expressions, so they need no Python UDFs or shuffles.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    isnull,
    length,
    lit,
    posexplode,
    reflect,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from bestiary.llm.columns import (
    SPACE,
    WORD,
    let,
    match_count,
    text_or_empty,
    with_struct_fields,
    words,
)

SAMPLE_ROWS = 2000


def _lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD))


def _count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return let(_lines(text), lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(text: Column) -> Column:
    """Count the words covered by duplicate word trigrams, including their first occurrences."""

    def build_sorted_trigrams(tokens: Column) -> Column:
        def build_trigram(pos: Column) -> Column:
            phrase = concat_ws(" ", tokens[pos], tokens[pos + 1], tokens[pos + 2])
            return struct(phrase.alias("phrase"), pos.alias("at"))

        starts = sequence(lit(0), size(tokens) - 3)
        return when(size(tokens) > 3, sort_array(transform(starts, build_trigram)))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            prev_phrase, next_phrase = (
                get(trigrams, index + step)["phrase"] for step in (-1, 1)
            )
            return (trigram["phrase"] == prev_phrase) | (
                trigram["phrase"] == next_phrase
            )

        spans = transform(
            F.filter(trigrams, is_duplicate)["at"], lambda i: sequence(i, i + 2)
        )
        return array_size(array_distinct(flatten(spans)))

    return coalesce(
        let(let(words(text), build_sorted_trigrams), count_covered_words), lit(0)
    )


def _length_without(text: Column, pattern: str) -> Column:
    return length(regexp_replace(text, pattern, ""))


MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: match_count(text, WORD),
    "word_chars": lambda text: _length_without(text, SPACE),
    "n_symbols": lambda text: match_count(text, "[#*$%&|<>]"),
    "n_lines": lambda text: size(_lines(text)),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
    "n_lettered_words": lambda text: match_count(text, r"\p{L}[^\x20\x09-\x0D]*"),
    "n_capital_runs": lambda text: match_count(text, r"\p{Lu}{2,}"),
}

Measure = Callable[[str], Column]


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate. ``rejects`` takes a function to look up ``MEASURES`` by name."""

    name: str
    rejects: Callable[[Measure], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and mean evaluation time per row, measured on a sample."""

    rule: Rule
    rejected_share: float
    nanoseconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejected_share / max(self.nanoseconds, 1.0)


def share_above(
    numerator: str, percent: int, denominator: str
) -> Callable[[Measure], Column]:
    return lambda measure: 100 * measure(numerator) > percent * measure(denominator)


def _has_abnormal_word_length(measure: Measure) -> Column:
    n_words = measure("n_words")
    return let(
        measure("word_chars"),
        lambda chars: (chars < 2 * n_words) | (chars > 15 * n_words),
    )


BASE_RULES = (
    Rule("too_short", lambda measure: measure("n_words") < 50),
    Rule("repeated_phrases", share_above("n_repeat_words", 50, "n_words")),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", share_above("n_symbols", 10, "n_words")),
    Rule("duplicate_lines", share_above("n_dup_lines", 50, "n_lines")),
    Rule("shouting", share_above("n_capital_runs", 50, "n_words")),
    Rule(
        "few_letters",
        lambda measure: 2 * measure("n_lettered_words") < measure("n_words"),
    ),
    Rule("word_length", _has_abnormal_word_length),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = ("n_words",),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add the measures in ``report``, the first failed rule (``rejected_by``) and a ``kept`` flag.

    Rules run on the full text in the order returned by ``estimate_rules``, and unreported measures
    are computed lazily. ``kept`` does not depend on rule order. Because the order is based on
    timings, ``rejected_by`` may vary between runs for a document that fails several rules.

    Null text is treated as empty, so all its measures are 0 and it fails ``too_short``. Rows are
    evaluated independently, including duplicates.
    """
    ordered_rules = [
        estimate.rule for estimate in estimate_rules(docs, rules, report, sample_rows)
    ]

    def add_rejection_reason(precomputed: Column) -> Column:
        measure = _make_measure_lookup(precomputed, report)
        checks = [when(rule.rejects(measure), rule.name) for rule in ordered_rules]
        return precomputed.withField(
            "rejected_by", coalesce(*checks, lit(None).cast("string"))
        )

    evaluated_df = with_struct_fields(
        docs, let(_build_measures_struct(report), add_rejection_reason)
    )
    return evaluated_df.withColumn("kept", isnull("rejected_by"))


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with their columns unchanged."""
    evaluated_df = apply_quality_rules(
        docs.select("text", struct("*").alias("row")), rules
    )
    return evaluated_df.filter("kept").select("row.*")


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = ("n_words",),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile the rules on about ``sample_rows`` rows and rank them by rejection rate per cost.

    Each rule is timed inside the tasks, which excludes scan and scheduling overhead. The measures
    in ``report`` are also excluded, since they are computed for every row anyway. Ties go to the
    cheaper rule, and empty input preserves the original order.
    """

    def nano_time() -> Column:
        return reflect(lit("java.lang.System"), lit("nanoTime")).cast("bigint")

    def profile_rule(predicate: Column) -> Column:
        return let(
            nano_time(),
            lambda start: array(predicate.cast("bigint"), nano_time() - start),
        )

    def profile_rules(precomputed: Column) -> Column:
        return array(
            *(
                profile_rule(rule.rejects(_make_measure_lookup(precomputed, report)))
                for rule in rules
            )
        )

    if not rules:
        return []
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    outcomes = sample.select(
        posexplode(let(_build_measures_struct(report), profile_rules)).alias(
            "rule", "outcome"
        )
    )
    means = outcomes.groupBy("rule").agg(
        *(avg(col("outcome")[field]) for field in (0, 1))
    )
    stats = {index: (rate or 0.0, cost) for index, rate, cost in means.collect()}
    estimates = [
        RuleEstimate(rule, *stats.get(i, (0.0, 0.0))) for i, rule in enumerate(rules)
    ]
    return sorted(estimates, key=lambda e: (-e.rejection_per_cost, e.nanoseconds))


def _compute_measure(name: str) -> Column:
    return MEASURES[name](text_or_empty()).cast("bigint")


def _build_measures_struct(names: Sequence[str]) -> Column:
    return struct(*(_compute_measure(name).alias(name) for name in names))


def _make_measure_lookup(precomputed: Column, names: Sequence[str]) -> Measure:
    return lambda name: precomputed[name] if name in names else _compute_measure(name)
