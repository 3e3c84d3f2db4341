from collections import Counter

import pytest

from bestiary.plans.models import sql as models_sql
from bestiary.plans.models.catalog import MODELS
from bestiary.plans.models.sql import DIM_CREATURE
from bestiary.plans.quality import queries
from bestiary.plans.quality.quarantine import split_raw_layer
from bestiary.plans.quality.sampling import draw_sample, count_rows_per_chain
from bestiary.plans.reports.queries import approx_stat_quantiles
from bestiary.sources.inputs import raw_tables
from bestiary.sources.schemas import (
    CHILD_TABLES,
    NON_LOOKUP_TABLES,
    LOOKUP_TABLES,
    RAW_TABLES,
)
from bestiary.sources.warehouse import CLEAN, QUARANTINE, SAMPLE
from tests.support import collect_row_counts, run_sql


def values(data_dir, table, column):
    result = run_sql(
        data_dir, f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL"
    )
    return result[column].to_pylist()


def test_clean_and_quarantined_rows_reconcile_with_raw_rows(
    spark, warehouse, awkward_dir
):
    raw = raw_tables(spark, awkward_dir)
    assert not split_raw_layer(warehouse, raw).problems
    for name in NON_LOOKUP_TABLES:
        clean_counts = collect_row_counts(warehouse.read(CLEAN, name))
        assert clean_counts + collect_row_counts(
            warehouse.read(QUARANTINE, name).drop("outcome")
        ) == collect_row_counts(raw[name])


def test_sample_contains_exactly_the_rows_of_sampled_chains(
    spark, warehouse, awkward_dir
):
    raw = raw_tables(spark, awkward_dir)
    tables = {name: df.collect() for name, df in raw.items()}

    def get_chain_rows(chain_ids):
        species = [
            r
            for r in tables["raw_creature_species"]
            if r.evolution_chain_id in chain_ids
        ]
        species_ids = {row.id for row in species} - {None}
        creatures = [
            row for row in tables["raw_creature"] if row.species_id in species_ids
        ]
        creature_ids = {row.id for row in creatures} - {None}
        children = {
            n: [row for row in tables[n] if row.creature_id in creature_ids]
            for n in CHILD_TABLES
        }
        return {"raw_creature_species": species, "raw_creature": creatures, **children}

    report = count_rows_per_chain(draw_sample(warehouse, raw, fraction=0.5)).collect()
    assert 3 < len(report) < 18
    for chain_id, *counts in report:
        assert counts == [len(rows) for rows in get_chain_rows({chain_id}).values()]
    expected = get_chain_rows({row.evolution_chain_id for row in report})
    for name, rows in (
        expected | {name: tables[name] for name in LOOKUP_TABLES}
    ).items():
        assert collect_row_counts(warehouse.read(SAMPLE, name)) == Counter(
            map(tuple, rows)
        )


def test_samples_about_ten_percent_of_chains(spark, medium_dir):
    chain_count = len(
        set(values(medium_dir, "raw_creature_species", "evolution_chain_id"))
    )
    sampled_count = queries.consistent_sample(spark, medium_dir).count()
    assert sampled_count == pytest.approx(chain_count / 10, abs=1.5 * chain_count**0.5)


def test_data_dictionary_reports_null_counts_for_every_model_column(spark, awkward_dir):
    entries = {
        entry[:2]: entry
        for entry in queries.data_dictionary(spark, awkward_dir).collect()
    }
    expected = {}
    for model in MODELS:
        sql_result = run_sql(awkward_dir, getattr(models_sql, model.upper()))
        for ordinal, column in enumerate(sql_result.column_names, start=1):
            expected[model, column] = (
                ordinal,
                sql_result.num_rows,
                sql_result[column].null_count,
            )
    assert {
        key: (v.ordinal, v.row_count, v.null_count) for key, v in entries.items()
    } == expected
    assert all(entry.description for entry in entries.values())
    assert entries["dim_effort_value", "stat"].checks == "not_null, unique_combination"
    assert entries["stg_types", "type_name"].checks is None
    assert entries["stg_types", "type_name"].built_from == "raw_types"


def test_out_of_range_stat_totals_log_warning(spark, awkward_dir, caplog):
    count = queries.check_accepted_range(spark, awkward_dir).count()
    assert (
        f"{count} rows of the main mart have an implausible stat total"
        in caplog.messages
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
class TestEstimates:
    def test_key_cardinality(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        report = queries.approx_key_cardinality(spark, data_dir).collect()
        assert len(report) == 18
        for table, column, non_null_rows, estimate in report:
            key_values = values(data_dir, table, column)
            assert non_null_rows == len(key_values)
            assert estimate == pytest.approx(len(set(key_values)), rel=0.03)

    def test_heavy_keys(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        report = queries.approx_heavy_keys(spark, data_dir).collect()
        for table, columns in queries.MONITORED_KEYS.items():
            for column in columns:
                exact_counts = Counter(values(data_dir, table, column))
                estimates = {
                    r.key_value: r.estimated_rows
                    for r in report
                    if r[:2] == (table, column)
                }
                assert {
                    key
                    for key in exact_counts
                    if exact_counts[key] >= exact_counts.total() / 100
                } <= estimates.keys()
                for key, estimate in estimates.items():
                    assert (
                        exact_counts[key]
                        >= exact_counts.total() / 200
                        >= abs(estimate - exact_counts[key])
                    )

    def test_stat_quantiles(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        mart_rows = run_sql(data_dir, DIM_CREATURE).to_pylist()
        report = approx_stat_quantiles(spark, data_dir).collect()
        generations_with_stats = {
            row["generation_id"] for row in mart_rows if row["stat_total"] is not None
        }
        assert {entry.generation_id for entry in report} == generations_with_stats
        for generation, measure, percentile, count, estimate in report:
            stat_values = [
                row[measure] for row in mart_rows if row["generation_id"] == generation
            ]
            stat_values = [value for value in stat_values if value is not None]
            assert count == len(stat_values)
            assert estimate in stat_values
            assert (
                sum(value < estimate for value in stat_values)
                <= (percentile / 100 + 0.005) * count + 1
            )
            assert (
                sum(value <= estimate for value in stat_values)
                >= (percentile / 100 - 0.005) * count - 1
            )


def test_source_dictionary_describes_every_raw_column_on_empty_input(spark, empty_dir):
    entries = {
        entry[:2]: entry
        for entry in queries.source_dictionary(spark, empty_dir).collect()
    }
    assert [entry[:4] for entry in entries.values()] == [
        (name, column.name, ordinal, column.dataType.simpleString())
        for name, table in RAW_TABLES.items()
        for ordinal, column in enumerate(table.schema, start=1)
    ]
    assert all(
        entry.table_description and entry.column_description
        for entry in entries.values()
    )
    assert entries["raw_creature", "id"][6:] == ("not_null, unique", None)
    assert entries["raw_creature", "height"][6:] == (None, None)
    assert entries["raw_creature_types", "type_id"][6:] == (
        "not_null, relationships",
        "raw_types",
    )
