"""Model and column descriptions. The build stores these as comments in the catalog."""

MODEL_DESCRIPTIONS = {
    "stg_creature": "Creatures: each variant of a species is one.",
    "stg_creature_species": "Species, with their generation, parent and rarity.",
    "stg_creature_forms": "Cosmetic and battle forms; a creature can have many.",
    "stg_creature_stats": "Stat values in long format, meant as one row per creature and stat.",
    "stg_creature_types": "Which type fills which slot of a creature.",
    "stg_creature_abilities": "Which ability fills which slot of a creature.",
    "stg_stats": "The stat lookup, which also names the columns of the stat pivots.",
    "stg_types": "The type lookup.",
    "stg_abilities": "The ability lookup.",
    "int_creature_stats_pivoted": "Stat values side by side, one row for each creature id.",
    "dim_creature": "The main mart: all that is known of each creature that has a species.",
    "dim_effort_value": "The effort mart: what defeating a creature yields, stat by stat.",
    "dim_species": "The main mart rolled up to one row for each species.",
    "pivot_ability_matrix": "One column for each ability, holding the slot that it fills.",
}

# A column name has the same meaning in every model.
COLUMN_DESCRIPTIONS = {
    "creature_id": "Identifies a creature.",
    "creature_name": "The creature's name, as a slug.",
    "height_decimetres": "Height, in tenths of a metre.",
    "weight_hectograms": "Weight, in tenths of a kilogram.",
    "base_experience": "Experience gained by defeating the creature.",
    "national_order": "Position in listings of the catalogue.",
    "is_default_form": "True for the standard creature of a species, or form of a creature.",
    "national_dex": "Identifies a species.",
    "species_name": "The species' name, as a slug.",
    "generation_id": "The generation in which this first appeared.",
    "evolves_from_species_id": "The parent species' id, as text; null at the base of a chain.",
    "capture_rate": "How easy the species is to catch; higher is easier.",
    "base_happiness": "Happiness of a creature that has just been caught.",
    "is_baby": "True for the infant stage of a chain.",
    "is_legendary": "True for a legendary species.",
    "is_mythical": "True for a mythical species.",
    "form_id": "Identifies a form.",
    "form_identifier": "The form's short name; null for a plain form.",
    "is_battle_only_form": "True if the form exists only during a battle.",
    "is_mega_form": "True for a mega form.",
    "forms_list": "The short names of the creature's forms, in order of form id.",
    "stat_id": "Identifies a stat.",
    "stat_name": "The stat's name, as a slug.",
    "stat": "The stat's name, as a slug.",
    "base_stat": "The creature's value for the stat.",
    "effort_value": "Effort in the stat that is gained by defeating the creature.",
    "type_id": "Identifies a type.",
    "type_name": "The type's name, as a slug.",
    "type_slot": "1 for the primary type, 2 for the secondary one.",
    "primary_type": "The type in slot 1.",
    "secondary_type": "The type in slot 2, if any.",
    "ability_id": "Identifies an ability.",
    "ability_name": "The ability's name, as a slug.",
    "ability_slot": "1 or 2 for a normal ability, 3 for the hidden one.",
    "is_hidden_ability": "The source's hidden flag. The marts go by the slot instead.",
    "is_main_series": "True if the ability belongs to the main games.",
    "ability_1": "The ability in slot 1.",
    "ability_2": "The ability in slot 2, if any.",
    "hidden_ability": "The ability in slot 3, if any.",
    "hp": "Hit points; the greatest value if several are recorded.",
    "attack": "Attack; the greatest value if several are recorded.",
    "defense": "Defense; the greatest value if several are recorded.",
    "special_attack": "Special attack; the greatest value if several are recorded.",
    "special_defense": "Special defense; the greatest value if several are recorded.",
    "speed": "Speed; the greatest value if several are recorded.",
    "accuracy": "Accuracy, which is no part of the total.",
    "evasion": "Evasion, which is no part of the total.",
    "special": "The undivided special stat, which is no part of the total.",
    "stat_total": "All values of the six core stats added up, repeated ones included.",
    "stat_tier": "Strength tier of the total, from S down to D. An unknown total is D.",
    "variants": "Number of distinct creatures of the species.",
    "forms": "Number of distinct forms of those creatures.",
    "default_creature_id": "The species' default creature; the smallest id if there are several.",
    "min_total": "The least stat total in the species.",
    "max_total": "The greatest stat total in the species.",
    "strongest_creature_id": "The creature with the greatest total; the smallest id on a tie.",
    "primary_types": "The distinct primary types in the species, in order.",
}

DESCRIPTIONS = MODEL_DESCRIPTIONS | COLUMN_DESCRIPTIONS
