"""Test CLI commands through the exit codes a scheduler relies on. All CSV data is synthetic."""

import pytest

from bestiary.cli import main
from bestiary.sources.warehouse import AUDIT, DEFAULT, RAW
from tests.catalogues import make_revision, rows, make_valid_tables
from tests.support import collect_row_counts, write_input_tables


@pytest.fixture
def run(spark, warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


def test_load_and_audit_fail_on_missing_files(run, warehouse, tmp_path, capsys):
    content = b"id,identifier,generation_id,damage_class_id\r\n1,a,1,\r\n"
    (tmp_path / "types.csv").write_bytes(content)
    assert run("load", "--delivery", tmp_path, "--files", "types.csv") == 0
    assert collect_row_counts(warehouse.read(RAW, "raw_types")) == {
        (1, "a", 1, None): 1
    }
    assert run("audit", "--files", "types.csv") == 0
    assert run("load", "--delivery", tmp_path) == 1
    assert run("audit") == 1
    assert "FAILED raw_stats: not loaded" in capsys.readouterr().err
    assert run("load-tolerant", "--delivery", tmp_path) == 0


@pytest.mark.parametrize("command", ["load", "load-tolerant"])
def test_rename_option_maps_source_file_and_column_names(
    run, warehouse, tmp_path, command
):
    (tmp_path / "monster_types.csv").write_text(
        '"monster_id","type_id","place"\n7,2,1\n'
    )
    load_args = command, "--delivery", tmp_path, "--files", "creature_types.csv"
    assert (
        run(*load_args, "--rename", "creature", "monster", "--rename", "slot", "place")
        == 0
    )
    assert collect_row_counts(
        warehouse.read(RAW, "raw_creature_types"), "creature_id", "slot"
    ) == {(7, 1): 1}


def test_positional_load_rejects_mismatched_header(run, tmp_path, capsys):
    (tmp_path / "monster_types.csv").write_text("monster_id,type_id,place\n7,2,1\n")
    assert (
        run("load-tolerant", "--delivery", tmp_path, "--rename", "creature", "monster")
        == 1
    )
    assert "instead of 'monster_id,type_id,slot'" in capsys.readouterr().err


def test_missing_delivery_fails_without_modifying_tables(run, warehouse, tmp_path):
    assert (
        run(
            "import-parquet",
            "--input",
            write_input_tables(tmp_path / "input", make_valid_tables()),
        )
        == 0
    )
    for command in ("load", "load-tolerant", "load-and-build", "sync"):
        assert run(command, "--delivery", tmp_path / "mistyped") == 1
    assert warehouse.read(RAW, "raw_creature").count() == 2


def test_load_reports_file_cache_status(run, tmp_path, capsys):
    lines = rows("line_id file_name line_text", (1, "types.csv", "1,a,1,1"))
    delivery_args = "--delivery", write_input_tables(
        tmp_path / "input", {"export_lines": lines}
    )
    for status, *flags in [["downloaded"], ["cached"], ["refreshed", "--refresh"]]:
        assert run("load", *delivery_args, "--files", "types.csv", *flags) == 0
        assert status in capsys.readouterr().out
    assert run("sync", *delivery_args) == 1
    assert run("describe-sources", "--schema-names", "landed", "cleaned", "served") == 0
    assert "The type's intended key." in capsys.readouterr().out


def test_checks_exit_nonzero_on_failures_but_not_warnings(run, warehouse, tmp_path):
    orphan_lines = rows(
        "line_id file_name line_text", (1, "creature.csv", "3,orphan,99,,,,,")
    )
    input_dir = write_input_tables(
        tmp_path / "input", {**make_valid_tables(), "export_lines": orphan_lines}
    )
    assert run("import-parquet", "--input", input_dir) == 0
    assert run("check") == 0
    assert run("drift", "--delivery", input_dir) == 0
    assert run("impact", "--input", input_dir) == 0
    assert warehouse.read(AUDIT, "mart_impact").count() == 0
    assert run("upsert", "--input", input_dir, "--files", "creature.csv") == 0
    assert run("build", "--models", "stg_creature", "stg_creature_species") == 1
    assert run("failing-values") == 0
    assert collect_row_counts(warehouse.read(AUDIT, "failing_values"), "value") == {
        ("99",): 2,
        ("60",): 1,
    }
    assert run("describe") == 0
    assert run("sample", "--fraction", 1) == 0
    assert run("build", "--schema", "sample", "--models", "stg_creature") == 0


def test_revisions_are_merged_and_survive_export_round_trip(run, warehouse, tmp_path):
    revisions = {"stat_revisions": [make_revision(1, 1, 1, 300, day=0)]}
    input_dir = write_input_tables(
        tmp_path / "input", {**make_valid_tables(), **revisions}
    )
    for command in (
        "import-parquet",
        "refresh-mart",
        "merge-revisions",
        "stream latest-stats",
    ):
        assert run(*command.split(), "--input", input_dir) == 0
    for command in ("export", "reload"):
        assert run(command, "--folder", tmp_path / "export") == 0
    assert (
        warehouse.read(RAW, "raw_creature_stats").filter("base_stat = 300").count() == 1
    )
    assert {"latest_stats", "dim_creature_incremental"} <= warehouse.tables(
        DEFAULT
    ).keys()
    assert run("compact", "--table", DEFAULT, "dim_creature_incremental") == 0
    assert collect_row_counts(
        warehouse.spark.table("dim_creature_incremental"), "hp"
    ) == {(300,): 1, (10,): 1}
    assert (
        run("superseded", "--table", RAW, "raw_types", "--output", tmp_path / "old")
        == 0
    )
    assert warehouse.spark.read.parquet(str(tmp_path / "old")).count() == 1


def test_sql_resolves_tables_views_and_batches_missing_from_catalog(
    run, warehouse, tmp_path
):
    spark = warehouse.spark
    input_dir = write_input_tables(tmp_path / "input", make_valid_tables())
    assert run("import-parquet", "--input", input_dir) == 0
    assert run("build", "--models", "int_creature_stats_pivoted") == 0
    warehouse.table(DEFAULT, "chosen").add_batch(spark.range(2), 0)
    spark.sql("DROP VIEW int_creature_stats_pivoted")
    spark.sql("DROP TABLE stg.stg_creature_stats")
    query = "SELECT hp FROM int_creature_stats_pivoted JOIN chosen ON id = creature_id"
    assert run("sql", query, "--output", tmp_path / "result") == 0
    assert collect_row_counts(spark.read.parquet(str(tmp_path / "result"))) == {
        (60,): 1
    }


def test_query_writes_full_result(spark, small_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    assert (
        main(["query", "stg_stats", "--input", small_dir, "--output", output_dir]) == 0
    )
    assert spark.read.parquet(output_dir).count() == 9


@pytest.mark.parametrize("words", ["audit --files typo.csv", "build --models dim_typo"])
def test_rejects_unknown_file_and_model_names(run, words):
    with pytest.raises(SystemExit):
        run(*words.split())
