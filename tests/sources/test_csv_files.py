"""All CSV contents in this module, including the malformed ones, are synthetic test data."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql.types import StructType

from bestiary.operators.frames import create_literal_df
from bestiary.sources.csv_files import read_csv, read_exported_csv, write_csv
from tests.catalogues import EDGE_CASE_TEXTS
from tests.support import collect_row_counts


@pytest.fixture
def csv_file(tmp_path):
    def write(text):
        (tmp_path / "file.csv").write_text(text)
        return str(tmp_path / "file.csv")

    return write


def test_infers_types_except_for_overridden_columns(spark, csv_file):
    path = csv_file('id,name,code,size\n1,"a ""b"", c",007,1.5\n2,d\\,,2\n')
    df = read_csv(spark, path, overrides={"code": "string"})
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "string", "string", "double"]
    assert set(collect_row_counts(df)) == {
        (1, 'a "b", c', "007", 1.5),
        (2, "d\\", None, 2.0),
    }


def test_supports_custom_delimiter(spark, csv_file):
    assert collect_row_counts(read_csv(spark, csv_file("a;b\n1;x,y\n"), sep=";")) == {
        (1, "x,y"): 1
    }


def test_rejects_override_for_unknown_column(spark, csv_file):
    with pytest.raises(ValueError, match="typo"):
        read_csv(spark, csv_file("a\n1\n"), overrides={"typo": "string"})


@pytest.mark.parametrize(
    "text", ["b,a\n1,2\n", "a\n1\n", "a,b\n1\n", "a,b\n1,2,3\n", "a,b\n1,x\n"]
)
def test_schema_mismatch_fails_instead_of_producing_nulls(spark, csv_file, text):
    df = read_exported_csv(
        spark, csv_file(text), StructType.fromDDL("a bigint, b bigint")
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        df.collect()


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = 'a", \\\n\r\t\0\ufeff\uffff'
    texts = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product(alphabet, repeat=length)
    ]
    rows = [(text, -(2**63), text) for text in texts + EDGE_CASE_TEXTS] + [
        (None, None, None)
    ] * 2
    df = create_literal_df(spark, rows, "first string, number bigint, last string")
    write_csv(df, str(tmp_path / "export"))
    expected = Counter(
        (first or None, number, last or None) for first, number, last in rows
    )
    assert (
        collect_row_counts(
            read_exported_csv(spark, str(tmp_path / "export"), df.schema)
        )
        == expected
    )
