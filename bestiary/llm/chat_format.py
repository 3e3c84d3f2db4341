"""Format conversations as training text with a loss mask, using only Spark SQL."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    every,
    flatten,
    floor,
    lag,
    lit,
    max_by,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from bestiary.llm.columns import text_or_empty

TURNS_PER_CHUNK = 1024

START = "start"
UNKNOWN_STATE = "lost"


@dataclass(frozen=True)
class Role:
    """A role's turn delimiters, allowed source states, target state and loss mask flags."""

    opening: str
    closing: str
    allowed_in: tuple[str, ...]
    enters: str
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class Template:
    """A state machine over ``roles`` that begins in ``START`` and must end in a final state.

    An invalid turn still transitions to its role's state, so each violation is flagged once, where
    it occurs. An undeclared role enters ``UNKNOWN_STATE``; its name and text are delimited by the
    three ``other_markers``. Markers are control strings, and are escaped when they appear in text.
    """

    roles: Mapping[str, Role]
    final_states: tuple[str, ...]
    other_markers: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self):
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("A marker needs two characters or more, and no backslash")
        if len({role.opening for role in self.roles.values()}) < len(self.roles):
            raise ValueError("Each role needs an opening of its own")

    @property
    def markers(self) -> list[str]:
        role_markers = chain.from_iterable(
            (role.opening, role.closing) for role in self.roles.values()
        )
        return [*role_markers, *self.other_markers]


INSTRUCT_TEMPLATE = Template(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", allowed_in=(START,), enters="briefed"),
        "user": Role(
            "[INST]",
            "[/INST]",
            allowed_in=(START, "briefed", "replied"),
            enters="asked",
        ),
        "assistant": Role(
            "<s>", "</s>", allowed_in=("asked",), enters="replied", loss_on_text=True
        ),
    },
    final_states=("replied",),
)


def format_turns(
    turns_df: DataFrame, template: Template = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Validate and format each row of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each output row has ``conv_id``, a zero-based ``position``, an ``is_allowed`` flag, the
    ``state`` after the turn, and its ``segments``, each a ``text`` with a ``loss`` flag. No turns
    are dropped, and other columns are ignored.

    A null role or text is treated as empty. Turns are ordered by ``turn`` (nulls last), role and
    text; duplicates are kept. Rows with a null ``conv_id`` form one conversation. Long
    conversations are split across tasks in chunks of turn numbers, each joined to its entry state.
    """
    chunk_number = floor(col("turn") / TURNS_PER_CHUNK).alias("number")
    states_df = _with_states(turns_df, template).withColumn(
        "stretch", struct("conv_id", chunk_number)
    )
    last_state = F.max(struct("turn", "role", "state"))["state"].alias("state")
    chunks_df = states_df.groupBy("stretch").agg(count("*").alias("length"), last_state)
    chunk_window = Window.partitionBy("stretch.conv_id").orderBy(
        asc_nulls_last("stretch.number")
    )
    entry_states_df = chunks_df.select(
        "stretch",
        lag("state", default=START).over(chunk_window).alias("entry_state"),
        (F.sum("length").over(chunk_window) - col("length")).alias("first_position"),
    )
    return _run_state_machine(
        states_df.join(entry_states_df, "stretch"), "stretch", template
    )


def format_conversations(
    turns_df: DataFrame, template: Template = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Format turns as in ``format_turns`` and return one row per conversation, valid or not.

    Each row has the ordered ``segments``, their concatenated text as ``formatted``, the position of
    the first invalid turn as ``first_fault``, and ``is_valid`` (no invalid turns, and ends in a
    final state). Use ``format_turns`` for conversations that exceed Spark's 2 GB limit per value.
    """
    sorted_turns = sort_array(collect_list(struct("position", "segments")))
    ends_in_final_state = max_by("state", "position").isin(*template.final_states)
    states_df = _with_states(turns_df, template).withColumns(
        {"entry_state": lit(START), "first_position": lit(0).cast("bigint")}
    )
    # The aggregation shuffles by conversation anyway, so the state machine shares that shuffle.
    by_conversation = _run_state_machine(states_df, "conv_id", template).groupBy(
        "conv_id"
    )
    conversations_df = by_conversation.agg(
        flatten(sorted_turns["segments"]).alias("segments"),
        F.min(when(~col("is_allowed"), col("position"))).alias("first_fault"),
        (every("is_allowed") & ends_in_final_state).alias("is_valid"),
    )
    return conversations_df.withColumn("formatted", array_join("segments.text", ""))


def parse_turns(formatted: Column, template: Template = INSTRUCT_TEMPLATE) -> Column:
    """Parse a formatted conversation back into the ``role`` and ``text`` of each turn."""
    role_prefix, text_prefix, text_suffix = map(re.escape, template.other_markers)
    opening_to_role = {role.opening: name for name, role in template.roles.items()}
    closing_pattern = _alternation_pattern(
        role.closing for role in template.roles.values()
    )
    header_pattern = (
        f"({_alternation_pattern(opening_to_role)})|{role_prefix}(.*?){text_prefix}"
    )
    turn_pattern = lit(
        f"(?s)(?:{header_pattern})(.*?)(?:{closing_pattern}|{text_suffix})"
    )
    groups = enumerate(("opening", "role", "text"), start=1)
    matches = arrays_zip(
        *(regexp_extract_all(formatted, turn_pattern, n).alias(g) for n, g in groups)
    )
    role_lookup = create_map(*map(lit, chain.from_iterable(opening_to_role.items())))

    def parse_match(match: Column) -> Column:
        role = coalesce(
            try_element_at(role_lookup, match["opening"]), unescape(match["role"])
        )
        return struct(role.alias("role"), unescape(match["text"]).alias("text"))

    return transform(matches, parse_match)


def escape(text: Column, template: Template = INSTRUCT_TEMPLATE) -> Column:
    """Double each backslash, and insert one after the first character of each marker.

    A marker prefix at the end of the text is also escaped, so that what follows cannot complete it.
    """
    prefixes = {
        marker[:length]
        for marker in template.markers
        for length in range(1, len(marker))
    }
    pattern = rf"(?s)\\|(?={_alternation_pattern(template.markers)}|(?:{_alternation_pattern(prefixes)})\z)."
    first_characters = re.escape(
        "".join(sorted({marker[0] for marker in template.markers}))
    )
    return regexp_replace(text, rf"(?=[\\{first_characters}])(?:{pattern})", r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.?)", "$1")


def _with_states(turns_df: DataFrame, template: Template) -> DataFrame:
    text_columns = (text_or_empty(name).alias(name) for name in ("role", "text"))
    normalized_df = turns_df.select("conv_id", "turn", *text_columns)
    return normalized_df.withColumn(
        "state", _get_role_field(template, "enters", lit(UNKNOWN_STATE))
    )


def _run_state_machine(
    turns_df: DataFrame, partition_key: str, template: Template
) -> DataFrame:
    """Validate and format each partition's turns from its ``entry_state`` and ``first_position``."""
    turn_window = Window.partitionBy(partition_key).orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    prev_state = coalesce(lag("state").over(turn_window), "entry_state")
    allowed_states = _get_role_field(template, "allowed_in", array())
    return turns_df.select(
        "conv_id",
        (col("first_position") + row_number().over(turn_window) - 1).alias("position"),
        array_contains(allowed_states, prev_state).alias("is_allowed"),
        "state",
        _segments(template).alias("segments"),
    )


def _segments(template: Template) -> Column:
    role_prefix, text_prefix, text_suffix = map(lit, template.other_markers)
    default_opening = concat(role_prefix, escape(col("role"), template), text_prefix)
    no_loss = lit(False)
    segments = (
        (_get_role_field(template, "opening", default_opening), no_loss),
        (
            escape(col("text"), template),
            _get_role_field(template, "loss_on_text", no_loss),
        ),
        (
            _get_role_field(template, "closing", text_suffix),
            _get_role_field(template, "loss_on_closing", no_loss),
        ),
    )
    return array(
        *(struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )


def _get_role_field(template: Template, field: str, default: Column) -> Column:
    """Return ``field`` for the row's role, or ``default`` if the role is not in the template."""
    values = {name: getattr(role, field) for name, role in template.roles.items()}
    cases = (
        when(
            col("role") == name, lit(list(value) if isinstance(value, tuple) else value)
        )
        for name, value in values.items()
    )
    return coalesce(*cases, default)


def _alternation_pattern(strings: Iterable[str]) -> str:
    """Build a regex that matches any of the literal strings, longest first."""
    return "|".join(map(re.escape, sorted(set(strings), key=lambda s: (-len(s), s))))
