"""Small test catalogues as dictionaries. All names and malformed lines are synthetic."""

from datetime import UTC, datetime, timedelta
from itertools import product
from random import Random

from bestiary.sources.schemas import NON_LOOKUP_TABLES, RAW_TABLES, TEXT

STAT_NAMES = (
    "hp attack defense special-attack special-defense speed accuracy evasion special"
)
STAT_LOOKUP = [
    {"id": n, "identifier": name} for n, name in enumerate(STAT_NAMES.split(), start=1)
]

EDGE_CASE_TEXTS = [
    *(
        "plain",
        "two-words",
        "two_words",
        "Two-Words",
        "",
        " ",
        " padded\t",
        "null",
        "007",
        "a,b",
    ),
    *(
        'say "hi"',
        '"',
        '""',
        "back\\slash",
        "\\",
        "#hash",
        "été",
        "Ａ",
        "🐌",
        "long" * 1500,
    ),
]


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_revision(
    revision_id, creature_id, stat_id, base_stat, day, received_day=None, delete=False
):
    """Build a stat revision. Days are offsets from 2025-01-01; `received_day` defaults to `day`."""
    start = datetime(2025, 1, 1, tzinfo=UTC)
    return {
        "revision_id": revision_id,
        "creature_id": creature_id,
        "stat_id": stat_id,
        "base_stat": base_stat,
        "effort": 0,
        "is_delete": delete,
        "revised_at": start + timedelta(days=day),
        "received_at": start
        + timedelta(days=day if received_day is None else received_day),
    }


def stat_rows(creature_id, *values, effort=0):
    """Build one stat row per value, with stat ids starting at 1."""
    return [
        {
            "creature_id": creature_id,
            "stat_id": stat_id,
            "base_stat": value,
            "effort": effort,
        }
        for stat_id, value in enumerate(values, start=1)
    ]


def make_valid_tables():
    """Build two creatures that pass every check. The second one's low stats trigger a warning."""
    return {
        "raw_creature_species": rows("id identifier generation_id", (1, "alpha", 1)),
        "raw_creature": rows(
            "id identifier species_id", (1, "alpha", 1), (2, "alpha-runt", 1)
        ),
        "raw_creature_forms": rows("id creature_id", (1, 1), (2, 2)),
        "raw_creature_stats": stat_rows(1, *[60] * 6) + stat_rows(2, *[10] * 6),
        "raw_creature_types": rows("creature_id type_id slot", (1, 1, 1), (2, 1, 1)),
        "raw_creature_abilities": rows("creature_id ability_id slot", (1, 1, 1)),
        "raw_stats": STAT_LOOKUP,
        "raw_types": rows("id identifier", (1, "cinder")),
        "raw_abilities": rows("id identifier", (1, "amber-plume")),
    }


def make_worked_example():
    """Build six creatures with distinct data quality issues and hand-computed model outputs."""
    return {
        "raw_creature_species": rows(
            "id identifier generation_id evolves_from_species_id is_baby is_legendary is_mythical",
            (1, "alpha", 1, None, 1, 0, 0),
            (2, "beta", 1, "1", 0, 0, 0),
            (3, "gamma", 2, None, 0, 1, 1),
        ),
        "raw_creature": rows(
            "id identifier species_id is_default",
            *[(1, "alpha", 1, 1), (2, "beta", 2, 1), (3, "beta-mega", 2, 0)],
            *[(4, "gamma", 3, 1), (5, "gamma-bare", 3, 0), (6, "orphan", 99, 1)],
        ),
        "raw_creature_forms": rows(
            "id form_identifier creature_id",
            *[(10, None, 1), (22, "a", 2), (20, "z", 2), (21, None, 2), (23, "a", 2)],
            (30, "mega", 3),
        ),
        "raw_creature_stats": [
            *stat_rows(1, 50, 50, 50, 50, 60, 60, 100, effort=1),
            *stat_rows(2, 70, 70, 70, 70, 70, 70),
            *stat_rows(3, 100, 100, 100, 100, 90, 90, effort=3),
            *stat_rows(4, 90, effort=1),
            *stat_rows(6, 10, effort=1),
        ],
        "raw_creature_types": rows(
            "creature_id type_id slot",
            *[(1, 1, 1), (2, 1, 1), (2, 2, 2), (3, 2, 1), (3, 1, 3), (4, 77, 1)],
        ),
        "raw_creature_abilities": rows(
            "creature_id ability_id is_hidden slot",
            *[(1, 1, 0, 1), (1, 3, 1, 3), (2, 1, 0, 1), (2, 2, 0, 1), (3, 2, 1, 2)],
        ),
        "raw_stats": STAT_LOOKUP,
        "raw_types": rows("id identifier", (1, "cinder"), (2, "rime")),
        "raw_abilities": rows(
            "id identifier", (1, "amber"), (2, "wary"), (3, "swift-eddy")
        ),
    }


def make_edge_case_tables(seed):
    """Generate random rows over a small id range to combine nulls, duplicates, orphans and cycles.

    Id 1 is a hot key throughout, and the stat lookup uses non-standard ids.
    """
    rng = Random(seed)
    stat_ids = [-3, 0, 2, 7, 8, 15, 16, 40, 2**40]
    parent_id_formats = [
        "{}",
        "{}",
        "{}",
        " {} ",
        "+{}",
        "00{}",
        "{}.0",
        "\t{}",
        "{}\n",
        "",
        "9" * 20,
        "٣",
    ]
    domains = {
        "creature_id": [1] * 20 + list(range(-2, 44)),
        "species_id": [1] * 12 + list(range(-2, 34)),
        "stat_id": [*stat_ids[:6] * 3, *stat_ids[6:8], 99],
        "base_stat": [0, -1, 999, *range(20, 130, 5)],
        "slot": [1, 1, 2, 2, 3, 0, 4],
        "evolution_chain_id": range(25),
        "type_id": range(6),
        "ability_id": range(14),
        "sort_order": [-(2**63), 2**63 - 1, 2**63 - 1, 5],
    }

    def generate_value(column, ids):
        if rng.random() < 0.08:
            return None
        if column.name == "evolves_from_species_id":
            return rng.choice(parent_id_formats[:6] * 2 + parent_id_formats).format(
                rng.choice(ids)
            )
        if column.dataType == TEXT:
            return rng.choice(EDGE_CASE_TEXTS)
        return rng.choice({"id": ids, **domains}.get(column.name, [0, 0, 1, 1, 2, -1]))

    def generate_rows(name, count, ids=range(-2, 40)):
        records = [
            {c.name: generate_value(c, ids) for c in RAW_TABLES[name].schema}
            for _ in range(count)
        ]
        return records + rng.choices(records, k=count // 6)

    values = [
        (*pair, rng.randint(5, 99)) for pair in product(range(5, 30), stat_ids[:6])
    ]
    complete_stats = rows("creature_id stat_id base_stat", *values)
    export_tables = {name: generate_rows(name, 40) for name in NON_LOOKUP_TABLES}
    tables = {
        "raw_creature": generate_rows("raw_creature", 50),
        "raw_creature_species": generate_rows(
            "raw_creature_species", 40, range(-2, 30)
        ),
        "raw_creature_forms": generate_rows(
            "raw_creature_forms", 90, range(-40_000, 90_000, 1_500)
        ),
        "raw_creature_stats": generate_rows("raw_creature_stats", 400) + complete_stats,
        "raw_creature_types": generate_rows("raw_creature_types", 140),
        "raw_creature_abilities": generate_rows("raw_creature_abilities", 140),
        "raw_stats": [{**row, "id": n} for row, n in zip(STAT_LOOKUP, stat_ids)][::-1],
        "raw_types": generate_rows("raw_types", 7, range(5)),
        "raw_abilities": generate_rows("raw_abilities", 18, range(12)),
    }
    export_tables = {
        name: new_rows + rng.choices(tables[name], k=10)
        for name, new_rows in export_tables.items()
    }
    revisions = [
        make_revision(
            revision_id,
            rng.choice([*domains["creature_id"], None]),
            rng.choice([*domains["stat_id"], None]),
            rng.choice([*domains["base_stat"], None]),
            day=(day := rng.randrange(0, 45, 5) + rng.choice([0, 0.99])),
            received_day=day + rng.choice([0, 1 / 24, 0.5, 12]),
            delete=rng.random() < 0.25,
        )
        for revision_id in rng.sample(range(1000), 200)
    ]
    feeds = {
        "export_lines": _make_export_lines(export_tables, rng),
        "stat_revisions": revisions + revisions[::9],
    }
    return tables | feeds


def _make_export_lines(tables, rng):
    def format_field(value):
        text = "" if value is None else str(value).replace("\n", "")
        needs_quotes = "," in text or '"' in text or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [("Creature.csv", "1"), ("calls.csv", ""), ("types.csv", "   ")]
    for name, records in tables.items():
        header = ",".join(RAW_TABLES[name].schema.names)
        data_lines = [
            ",".join(map(format_field, record.values())) for record in records
        ]
        lines += [
            (RAW_TABLES[name].file_name, text)
            for text in (header, *data_lines, "", header)
        ]
    invalid_integers = ["1.5", " 1", "1e3", "9223372036854775808", '"1,200"', "+", "７"]
    lines += [("creature_stats.csv", f"1,2,{text},-.5e-3") for text in invalid_integers]
    malformed_lines = [
        "1,2,3",
        "1,2,3,4,",
        '1,"2,3,4',
        '1,2",3,4',
        '1,"2"x,3,4',
        '1, "2",3,4',
        "\t",
    ]
    lines += [("creature_abilities.csv", text) for text in malformed_lines]
    return rows(
        "line_id file_name line_text", *[(n, *line) for n, line in enumerate(lines)]
    )
