"""Descriptions of the raw tables and columns, stored as catalog comments on every load."""

_CREATURE_DESCRIPTION = "The creature that the row belongs to."
_GENERATION_DESCRIPTION = "The generation in which this first appeared."
_DAMAGE_CLASS_DESCRIPTION = "Code of the class of damage, if there is one."
_SORT_ORDER_DESCRIPTION = "Position in listings of the catalogue."

# Table-level descriptions are keyed by the table name. Flags are true for any non-zero value.
SOURCE_DESCRIPTIONS = {
    "raw_creature": {
        "raw_creature": "Creatures as delivered, meant as one row for each variant of a species.",
        "id": "The creature's intended key.",
        "identifier": "The creature's name, as a slug.",
        "species_id": "The species that the creature is a variant of.",
        "height": "Height, in decimetres.",
        "weight": "Weight, in hectograms.",
        "base_experience": "Experience that the creature yields when defeated.",
        "sort_order": _SORT_ORDER_DESCRIPTION,
        "is_default": "Flag for the default variant of the species.",
    },
    "raw_creature_species": {
        "raw_creature_species": "Species as delivered, meant as one row for each.",
        "id": "The species' intended key; the models call it national_dex.",
        "identifier": "The species' name, as a slug.",
        "generation_id": "The generation, from 1 to 9, that introduced the species.",
        "evolves_from_species_id": "The parent species' id, as text; null at the base of a chain.",
        "evolution_chain_id": "The family that the source declares the species to be in.",
        "color_id": "Code of the species' colour.",
        "shape_id": "Code of the species' body shape.",
        "habitat_id": "Code of the species' habitat, where known.",
        "gender_rate": "The female share in eighths, or -1 for a species without gender.",
        "capture_rate": "How easy the species is to catch; higher is easier.",
        "base_happiness": "Happiness of a creature that has just been caught.",
        "is_baby": "Flag for the infant stage of a chain.",
        "hatch_counter": "How long an egg of the species takes to hatch.",
        "has_gender_differences": "Flag for a species whose genders look different.",
        "growth_rate_id": "Code of the rate at which the species grows.",
        "forms_switchable": "Flag for a species that can change between its forms.",
        "is_legendary": "Flag for a legendary species.",
        "is_mythical": "Flag for a mythical species.",
        "sort_order": _SORT_ORDER_DESCRIPTION,
        "conquest_order": "Position in a second listing, which most species are not in.",
    },
    "raw_creature_forms": {
        "raw_creature_forms": "Cosmetic and battle forms as delivered; a creature can have many.",
        "id": "The form's intended key.",
        "identifier": "The form's full name, as a slug.",
        "form_identifier": "The form's short name; null for a plain form.",
        "creature_id": _CREATURE_DESCRIPTION,
        "introduced_in_version_group_id": "Code of the release that introduced the form.",
        "is_default": "Flag for the default form of the creature.",
        "is_battle_only": "Flag for a form that exists only during a battle.",
        "is_mega": "Flag for a mega form.",
        "form_order": "Position among the creature's forms on display, as text.",
        "sort_order": _SORT_ORDER_DESCRIPTION,
    },
    "raw_creature_stats": {
        "raw_creature_stats": "Stat values in long format, meant as one row per creature and stat.",
        "creature_id": _CREATURE_DESCRIPTION,
        "stat_id": "The stat that the row gives a value for.",
        "base_stat": "The creature's value for the stat, mostly from 1 to 255.",
        "effort": "What the creature yields in the stat when defeated, mostly from 0 to 3.",
    },
    "raw_stats": {
        "raw_stats": "The lookup of stats: the six core stats and three others.",
        "id": "The stat's key.",
        "damage_class_id": _DAMAGE_CLASS_DESCRIPTION,
        "identifier": "The stat's name, as a slug.",
        "is_battle_only": "Flag for a stat that exists only during a battle.",
        "game_index": "The game's internal index of the stat, if it has one.",
    },
    "raw_creature_types": {
        "raw_creature_types": "Bridge to types, meant as one row per creature and slot.",
        "creature_id": _CREATURE_DESCRIPTION,
        "type_id": "The type that fills the slot.",
        "slot": "1 for the primary type, 2 for the secondary one.",
    },
    "raw_types": {
        "raw_types": "The lookup of types, unused ones included.",
        "id": "The type's intended key.",
        "identifier": "The type's name, as a slug.",
        "generation_id": _GENERATION_DESCRIPTION,
        "damage_class_id": _DAMAGE_CLASS_DESCRIPTION,
    },
    "raw_creature_abilities": {
        "raw_creature_abilities": "Bridge to abilities, meant as one row per creature and slot.",
        "creature_id": _CREATURE_DESCRIPTION,
        "ability_id": "The ability that fills the slot.",
        "is_hidden": "Flag for a hidden ability. It can contradict the slot.",
        "slot": "1 or 2 for a normal ability, 3 for the hidden one.",
    },
    "raw_abilities": {
        "raw_abilities": "The lookup of abilities, unused ones included.",
        "id": "The ability's intended key.",
        "identifier": "The ability's name, as a slug.",
        "generation_id": _GENERATION_DESCRIPTION,
        "is_main_series": "Flag for an ability that belongs to the main games.",
    },
}
