import os
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from bestiary.operators.frames import create_literal_df
from bestiary.plans.models.queries import int_creature_stats_pivoted
from bestiary.sources import stored_table
from bestiary.sources.scratch import (
    materialize,
    materialize_with_counts,
    materialize_job,
    scratch_scope,
    get_checkpoint_folder,
)
from bestiary.sources.warehouse import (
    AUDIT,
    DEFAULT,
    QUARANTINE,
    RAW,
    STAGING,
    Warehouse,
)
from tests.support import collect_row_counts, list_scratch_dirs


def make_key_value_df(spark, *rows):
    return create_literal_df(spark, rows, "key bigint, value string")


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("trial", "numbers", spark.range(3))
    failing_df = spark.range(100).filter(
        assert_true(col("id") < 99, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace("trial", "numbers", failing_df)
    assert (
        warehouse.read("trial", "numbers").count()
        == spark.table("trial.numbers").count()
        == 3
    )
    assert warehouse.replace("trial", "numbers", spark.range(5)).count() == 5


def test_replacing_table_from_itself_does_not_affect_existing_readers(spark, warehouse):
    original_df = warehouse.replace("trial", "numbers", spark.range(3))
    warehouse.replace(
        "trial", "numbers", original_df.selectExpr("string(id + 10) AS text")
    )
    assert set(collect_row_counts(original_df)) == {(0,), (1,), (2,)}
    assert set(collect_row_counts(spark.table("trial.numbers"), "text")) == {
        ("10",),
        ("11",),
        ("12",),
    }
    assert len(warehouse.table("trial", "numbers").superseded_folders()) == 1


def test_tables_are_discovered_from_storage_without_catalog_entries(spark, warehouse):
    assert not warehouse.tables("trial")
    warehouse.replace("trial", "nothing", spark.range(0))
    spark.sql("DROP TABLE trial.nothing")
    discovered_tables = Warehouse(spark, warehouse.root).tables("trial")
    assert list(discovered_tables) == ["nothing"]
    assert discovered_tables["nothing"].columns == ["id"]
    with pytest.raises(LookupError):
        warehouse.read("trial", "absent")


@pytest.mark.parametrize("name", ["plain", "with space, é and 'quotes'"])
@pytest.mark.usefixtures("warehouse")
def test_relative_root_resolves_to_same_location_in_catalog(spark, tmp_path, name):
    root = os.path.relpath(tmp_path / name)
    Warehouse(spark, root).replace("trial", "numbers", spark.range(3))
    assert spark.table("trial.numbers").count() == 3
    assert Warehouse(spark, root).read("trial", "numbers").count() == 3


def test_descriptions_become_catalog_comments(spark, warehouse):
    descriptions = {"numbers": "The table's rows", "id": "A \\ number"}
    warehouse.replace("trial", "numbers", spark.range(1), descriptions)
    assert (
        spark.catalog.getTable("trial.numbers").description == descriptions["numbers"]
    )
    assert (
        spark.table("trial.numbers").schema["id"].metadata["comment"]
        == descriptions["id"]
    )


def test_managed_table_with_same_name_is_not_dropped(spark, warehouse):
    spark.range(2).write.saveAsTable("kept_by_someone_else")
    with pytest.raises(ValueError, match="does not belong"):
        warehouse.replace("default", "kept_by_someone_else", spark.range(9))
    assert spark.table("kept_by_someone_else").count() == 2


def test_query_does_not_modify_tables_or_views_it_does_not_own(
    spark, warehouse, small_dir, tmp_path
):
    expected = collect_row_counts(int_creature_stats_pivoted(spark, small_dir))
    spark.sql("DROP TABLE stg.stg_creature_stats")
    spark.range(7).write.saveAsTable(
        "stg.stg_creature_stats", path=str(tmp_path / "foreign")
    )
    warehouse.replace_view(DEFAULT, "int_creature_stats_pivoted", "SELECT 1 AS one")
    assert collect_row_counts(int_creature_stats_pivoted(spark, small_dir)) == expected
    assert spark.table("stg.stg_creature_stats").count() == 7
    assert spark.table("int_creature_stats_pivoted").columns == ["one"]


def test_table_under_warehouse_root_is_replaceable_without_ownership_marker(
    spark, warehouse
):
    spark.range(7).write.saveAsTable("numbers", path=f"{warehouse.root}/default/older")
    warehouse.replace(DEFAULT, "numbers", spark.range(2))
    assert spark.table("numbers").count() == 2


def test_warehouses_sharing_catalog_require_distinct_schema_names(
    spark, warehouse, tmp_path
):
    warehouse.replace(RAW, "numbers", spark.range(1))
    conflicting_warehouse = Warehouse(spark, str(tmp_path / "other"))
    with pytest.raises(ValueError, match="does not belong"):
        conflicting_warehouse.replace(RAW, "numbers", spark.range(2))
    assert not conflicting_warehouse.tables(RAW)
    remapped_warehouse = Warehouse(
        spark,
        conflicting_warehouse.root,
        {RAW: " landed ", STAGING: " ", DEFAULT: "served"},
    )
    remapped_warehouse.replace(RAW, "numbers", spark.range(2))
    assert (
        spark.table("raw.numbers").count(),
        spark.table("landed.numbers").count(),
    ) == (1, 2)
    schema_names = [
        remapped_warehouse.schema_name(schema)
        for schema in (STAGING, AUDIT, QUARANTINE)
    ]
    assert schema_names == ["stg", "served", "served_quarantine"]


def test_appends_are_compacted_and_remain_visible_to_sql(spark, warehouse, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_LIVE_FOLDERS", 5)
    warehouse.replace(RAW, "log", make_key_value_df(spark, (-1, "a")))
    for batch_id in (*range(50), 49, 3):
        table = warehouse.table(RAW, "log")
        table.add_batch(make_key_value_df(spark, (batch_id, "a")), batch_id)
        assert len(table.live_folders()) <= 5
    expected = {(batch_id, "a"): 1 for batch_id in range(-1, 50)}
    assert (
        collect_row_counts(spark.table("raw.log"))
        == collect_row_counts(warehouse.read(RAW, "log"))
        == expected
    )
    assert table.read_last_full_write().count() == 1


def test_batch_append_is_idempotent(spark, warehouse):
    for batch_id in (1, 11, 1):
        warehouse.table("trial", "log").add_batch(
            make_key_value_df(spark, (1, "a")), batch_id
        )
    assert collect_row_counts(warehouse.read("trial", "log")) == {(1, "a"): 2}


def test_compaction_preserves_upserts(spark, warehouse, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_LIVE_FOLDERS", 2)
    batches = [[(1, "a"), (2, "a")], [(2, "b"), (None, "b")], [(3, "c")], [(None, "d")]]
    for batch_id in (0, 1, 2, 3, 1):
        table = warehouse.table("trial", "state", key=["key"])
        table.add_batch(make_key_value_df(spark, *batches[batch_id]), batch_id)
    assert len(table.live_folders()) == 2
    assert dict(table.read().collect()) == {1: "a", 2: "b", 3: "c", None: "d"}
    assert collect_row_counts(warehouse.read("trial", "state")) == collect_row_counts(
        table.read()
    )
    assert collect_row_counts(spark.table("trial.state")) == collect_row_counts(
        table.read()
    )


def test_read_fails_on_mixed_append_and_upsert_batches(spark, warehouse):
    warehouse.table("trial", "mixed", key=["key"]).add_batch(
        make_key_value_df(spark, (1, "a")), 0
    )
    warehouse.table("trial", "mixed").add_batch(make_key_value_df(spark, (1, "b")), 1)
    with pytest.raises(ValueError, match="one key"):
        warehouse.read("trial", "mixed")


def test_superseded_folders_exclude_latest_batch(spark, warehouse):
    table = warehouse.table("trial", "log")
    for batch_id in (0, 1):
        table.add_batch(make_key_value_df(spark, (batch_id, "a")), batch_id)
    assert collect_row_counts(table.read_batch(1)) == {(1, "a"): 1}
    oldest_folder = table.live_folders()[0]
    table.replace(table.read())
    assert table.superseded_folders() == [oldest_folder]


def test_materialize_writes_to_checkpoint_folder(spark):
    [path] = materialize(spark.range(5, numPartitions=1)).inputFiles()
    assert Path(get_checkpoint_folder(spark)).name in Path(path).parts
    assert materialize_with_counts(spark.range(5), col("id") > 2)[1:] == (5, 2)


def test_scratch_scope_cleans_up_only_its_own_results_on_failure(spark):
    outer_df = materialize(spark.range(3))
    initial_dirs = list_scratch_dirs(spark)
    with pytest.raises(InterruptedError), scratch_scope():
        result_df = materialize_job(
            spark, lambda: materialize(outer_df).union(materialize(outer_df))
        )
        assert (
            result_df.count() == 6 and len(list_scratch_dirs(spark) - initial_dirs) == 1
        )
        raise InterruptedError
    assert list_scratch_dirs(spark) == initial_dirs
    assert materialize(outer_df).count() == 3
