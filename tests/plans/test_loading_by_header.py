"""Tests that load CSV files from disk. All files, including the malformed ones, are synthetic."""

import pytest

from bestiary.plans.build.layers import build
from bestiary.plans.ingest.by_header import load_by_header
from bestiary.sources.delivery_folder import read_delivery
from bestiary.sources.schemas import InvalidInputError
from bestiary.sources.warehouse import RAW, STAGING
from tests.support import collect_row_counts

HEADER = "id,identifier,generation_id,damage_class_id\n"


@pytest.fixture
def deliver(tmp_path):
    def write(**files):
        for stem, parts in files.items():
            (tmp_path / f"{stem}.csv").mkdir(exist_ok=True)
            for index, text in enumerate(parts):
                (tmp_path / f"{stem}.csv" / f"part-{index}").write_bytes(text.encode())
        return str(tmp_path)

    return write


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_schema_follows_header_and_staging_model_builds(warehouse, deliver, end):
    header = f"x.y,generation_id,identifier,id{end}"
    parts = [f'{header}1.5,," a\r\n""é""\\ ",007{end}', f'{header}2,"",,-1{end}2,,,-1']
    result = load_by_header(warehouse, deliver(types=parts), ["types.csv", "stats.csv"])
    assert collect_row_counts(result.report, "status", "row_count") == {
        ("loaded", 3): 1,
        ("unavailable", None): 1,
    }
    raw_df = warehouse.read(RAW, "raw_types")
    assert (
        raw_df.schema.toDDL()
        == "`x.y` DOUBLE,generation_id STRING,identifier STRING,id BIGINT"
    )

    build(warehouse, warehouse.raw_tables(), ["stg_types"])
    staged_df = warehouse.read(STAGING, "stg_types")
    assert collect_row_counts(staged_df) == {
        (7, ' a\r\n"é"\\ ', None): 1,
        (-1, None, None): 2,
    }
    assert dict(staged_df.dtypes)["generation_id"] == "bigint"


@pytest.mark.parametrize(
    "parts",
    [
        [f"{HEADER}1,a,1\n"],
        [f"{HEADER}1,a,1,1,1\n"],
        [f'{HEADER}1,"a"b,1,1\n'],
        [f'{HEADER}1,"a,1,1\n'],
        [
            f"{HEADER}1,a,1,1\n",
            "generation_id,identifier,id,damage_class_id\n1,a,1,1\n",
        ],
        [""],
    ],
)
def test_malformed_file_leaves_tables_unchanged(warehouse, deliver, parts):
    with pytest.raises(Exception, match="types.csv"):
        load_by_header(warehouse, deliver(stats=["id\n1\n"], types=parts))
    assert not warehouse.tables(RAW)


def test_type_drift_fails_build_before_any_write(warehouse, deliver):
    load_by_header(warehouse, deliver(types=[f"{HEADER}1,a,7O,1\n"]))
    with pytest.raises(
        InvalidInputError, match="raw_types.generation_id is string instead of bigint"
    ):
        build(warehouse, warehouse.raw_tables(), ["stg_types"])
    assert not warehouse.tables(STAGING)


def test_positional_read_validates_header_of_every_part_file(spark, deliver):
    quoted_header = '"id","identifier",generation_id,damage_class_id\n'
    lines_df = read_delivery(
        spark, deliver(types=[f"{HEADER}1,a,1,1\n" * 2, quoted_header])
    )
    assert collect_row_counts(lines_df, "line_text") == {
        (HEADER.strip(),): 3,
        ("1,a,1,1",): 2,
    }
    with pytest.raises(InvalidInputError, match="part-1 starts with 'identifier,id'"):
        read_delivery(
            spark, deliver(types=[f"{HEADER}1,a,1,1\n", "identifier,id\na,1\n"])
        )
