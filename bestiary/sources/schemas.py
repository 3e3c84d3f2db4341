"""Input schemas for the nine raw tables (including their keys) and the two feeds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()


class InvalidInputError(ValueError):
    """Raised before a job writes anything if an input is missing or violates its definition."""


def _schema(column_names: str, **types: DataType) -> StructType:
    """Build a schema of nullable columns in order. Columns not in ``types`` default to bigint."""
    return StructType(
        [
            StructField(name, types.get(name, LongType()))
            for name in column_names.split()
        ]
    )


@dataclass(frozen=True, eq=False)
class RawTable:
    """Definition of a source system table. Key constraints are declared but not enforced.

    ``parents`` maps each foreign key column to the table whose ``id`` it references.
    ``type_overrides`` lists the columns whose type must not be inferred from the data.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ("id",)
    parents: Mapping[str, str] = field(default_factory=dict)
    type_overrides: Mapping[str, str] = field(default_factory=dict)
    is_lookup: bool = False

    @property
    def file_name(self) -> str:
        return self.name.removeprefix("raw_") + ".csv"

    @property
    def header(self) -> str:
        return ",".join(self.schema.names)


_TABLES_IN_LOAD_ORDER = (
    RawTable(
        "raw_creature",
        _schema(
            "id identifier species_id height weight base_experience sort_order is_default",
            identifier=TEXT,
        ),
        parents={"species_id": "raw_creature_species"},
    ),
    RawTable(
        "raw_creature_species",
        _schema(
            "id identifier generation_id evolves_from_species_id evolution_chain_id color_id"
            " shape_id habitat_id gender_rate capture_rate base_happiness is_baby hatch_counter"
            " has_gender_differences growth_rate_id forms_switchable is_legendary is_mythical"
            " sort_order conquest_order",
            identifier=TEXT,
            evolves_from_species_id=TEXT,
        ),
        type_overrides={"evolves_from_species_id": "string"},
    ),
    RawTable(
        "raw_creature_forms",
        _schema(
            "id identifier form_identifier creature_id introduced_in_version_group_id is_default"
            " is_battle_only is_mega form_order sort_order",
            identifier=TEXT,
            form_identifier=TEXT,
            form_order=TEXT,
        ),
        parents={"creature_id": "raw_creature"},
        type_overrides={"form_order": "string"},
    ),
    RawTable(
        "raw_creature_stats",
        _schema("creature_id stat_id base_stat effort"),
        key=("creature_id", "stat_id"),
        parents={"creature_id": "raw_creature", "stat_id": "raw_stats"},
    ),
    RawTable(
        "raw_stats",
        _schema(
            "id damage_class_id identifier is_battle_only game_index", identifier=TEXT
        ),
        is_lookup=True,
    ),
    RawTable(
        "raw_creature_types",
        _schema("creature_id type_id slot"),
        key=("creature_id", "slot"),
        parents={"creature_id": "raw_creature", "type_id": "raw_types"},
    ),
    RawTable(
        "raw_types",
        _schema("id identifier generation_id damage_class_id", identifier=TEXT),
        is_lookup=True,
    ),
    RawTable(
        "raw_creature_abilities",
        _schema("creature_id ability_id is_hidden slot"),
        key=("creature_id", "slot"),
        parents={"creature_id": "raw_creature", "ability_id": "raw_abilities"},
    ),
    RawTable(
        "raw_abilities",
        _schema("id identifier generation_id is_main_series", identifier=TEXT),
        is_lookup=True,
    ),
)

RAW_TABLES = {table.name: table for table in _TABLES_IN_LOAD_ORDER}
DECLARED_FILES = {table.file_name: table for table in _TABLES_IN_LOAD_ORDER}
LOOKUP_TABLES = tuple(table.name for table in _TABLES_IN_LOAD_ORDER if table.is_lookup)
NON_LOOKUP_TABLES = tuple(
    table.name for table in _TABLES_IN_LOAD_ORDER if not table.is_lookup
)
CHILD_TABLES = tuple(
    table.name for table in _TABLES_IN_LOAD_ORDER if "creature_id" in table.parents
)
DEPENDENCY_LEVELS = (("raw_creature_species",), ("raw_creature",), CHILD_TABLES)

INPUT_SCHEMAS = {
    **{table.name: table.schema for table in _TABLES_IN_LOAD_ORDER},
    "export_lines": _schema(
        "line_id file_name line_text", file_name=TEXT, line_text=TEXT
    ),
    "stat_revisions": _schema(
        "revision_id creature_id stat_id base_stat effort is_delete revised_at received_at",
        is_delete=BooleanType(),
        revised_at=TimestampType(),
        received_at=TimestampType(),
    ),
}


def get_tables_for_files(file_names: Sequence[str] | None = None) -> list[RawTable]:
    """Return the target tables for the given files, in the given order (all nine by default)."""
    if file_names is None:
        return list(_TABLES_IN_LOAD_ORDER)
    undeclared = [name for name in file_names if name not in DECLARED_FILES]
    if undeclared:
        raise ValueError(
            f"Undeclared files {undeclared}; choose from {list(DECLARED_FILES)}"
        )
    return [DECLARED_FILES[name] for name in dict.fromkeys(file_names)]
