"""Test the CSV regexes on synthetic lines against a character-by-character RFC 4180 parser."""

from itertools import product
from random import Random

from pyspark.sql.functions import col, transform, when
from pyspark.sql.types import StructType

from bestiary.functions import csv_text
from bestiary.operators.frames import create_literal_df


def parse_csv_line(line):
    """Return the fields of a CSV line, or None if its quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += character
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else [field or None for field in fields]


def evaluate_expression(spark, lines, expression):
    df = create_literal_df(spark, [(line,) for line in lines], "line string")
    return dict(df.select("line", expression(col("line"))).collect())


def test_short_lines_are_validated_and_split_per_rfc_4180(spark):
    lines = [
        "".join(chars) for size in range(7) for chars in product('a,"\\ ', repeat=size)
    ]
    schema = StructType.fromDDL("first string, second string")

    def parse_fields(line):
        texts = transform(csv_text.split_fields(line), csv_text.field_text)
        return when(csv_text.has_shape(line, schema), texts)

    parsed = {line: parse_csv_line(line) for line in lines}
    expected = {
        line: fields if fields and len(fields) == 2 else None
        for line, fields in parsed.items()
    }
    assert evaluate_expression(spark, lines, parse_fields) == expected


def test_accepts_only_integers_in_int64_range(spark):
    rng = Random(0)
    numbers = [2**63 + sign * 10**power for power in range(20) for sign in (-1, 1)]
    numbers += [2**63, 0, *(2**63 + rng.randint(-(10**n), 10**n) for n in range(19))]
    texts = [
        f"{prefix}{abs(n)}" for n in numbers for prefix in ("", "+", "-", "000", "-00")
    ]
    expected = {text: -(2**63) <= int(text) < 2**63 for text in texts}
    expected |= {f'"{text}"': in_range for text, in_range in expected.items()} | {
        "": True,
        '""': True,
    }
    invalid_texts = ["+", "1.0", " 1", "1 ", "1\r", "1e3", "７", "--1", '"1', '"1,2"']
    expected |= dict.fromkeys(invalid_texts, False)
    schema = StructType.fromDDL("number bigint")
    assert (
        evaluate_expression(
            spark, expected, lambda line: csv_text.is_well_formed(line, schema)
        )
        == expected
    )


def test_long_field_does_not_overflow_stack(spark):
    line = '1,"' + 'a"",' * 100_000 + '"'
    schema = StructType.fromDDL("id bigint, name string")
    actual = evaluate_expression(
        spark, [line, line[:-1]], lambda v: csv_text.is_well_formed(v, schema)
    )
    assert actual == {line: True, line[:-1]: False}


def test_infers_narrowest_type(spark):
    expected = {
        "0": 0,
        "-007": 0,
        str(2**63): 1,
        "1.5": 1,
        "-.5E+3": 1,
        "1e3": 1,
        None: None,
    }
    expected |= dict.fromkeys(["NaN", "1,200", " 1", "1d", ".", "0x10"], 2)
    assert evaluate_expression(spark, expected, csv_text.narrowest_type) == expected


def test_outline_preserves_line_structure_and_field_types(spark):
    fragments = ["7", "9" * 18, "e", "-", ".", "é b", ",", '"']
    lines = {
        "".join(parts) for size in range(6) for parts in product(fragments, repeat=size)
    }
    schema = StructType.fromDDL("first string, second string")

    def infer_types(line):
        texts = transform(csv_text.split_fields(line), csv_text.field_text)
        return when(
            csv_text.has_shape(line, schema), transform(texts, csv_text.narrowest_type)
        )

    outline_types = evaluate_expression(
        spark, lines, lambda line: infer_types(csv_text.outline(line))
    )
    assert outline_types == evaluate_expression(spark, lines, infer_types)
    assert set(
        evaluate_expression(spark, ["1,ab-c,", "905,zy,"], csv_text.outline).values()
    ) == {"0,x,"}
