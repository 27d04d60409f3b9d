"""Test number parsing, text normalization and CSV field parsing."""

import itertools

from pyspark.sql import Column
from pyspark.sql.functions import col

from roadlens.functions.csv_lines import has_open_quote, split_fields
from roadlens.functions.numbers import first_digit, parse_count, parse_damage_level
from roadlens.functions.text import plain_label, repaired_zip, unpadded, wording
from roadlens.operators.frames import local_table


def evaluate_expression(spark, expression: Column, texts) -> dict:
    df = local_table(spark, [(text,) for text in texts], "text string")
    return dict(df.repartition(1).select("text", expression).collect())


def quote_csv_field(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'


def test_parses_counts(spark):
    valid = {
        "7": 7,
        "10": 10,
        " 03 ": 3,
        "+4": 4,
        "-1": -1,
        "2.9": 2,
        "-0.9": 0,
        "3.": 3,
    }
    # Synthetic inputs that are almost valid counts.
    invalid = [
        None,
        "",
        " ",
        "x",
        "NA",
        "1e1",
        ".5",
        "1 2",
        "3\n",
        "\t3",
        "٣",
        "1234567890",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate_expression(spark, parse_count("text"), expected) == expected


def test_parses_damage_levels(spark):
    levels = {
        "DAMAGED 3 TO 5": 3,
        "DAMAGED 10": 10,
        "LEVEL 06": 6,
        "-5": 5,
        "0" * 20 + "5": 5,
    }
    levels |= {
        "2147483647": 2147483647,
        "2147483648": None,
        "NO DAMAGE": None,
        None: None,
    }
    assert evaluate_expression(spark, parse_damage_level("text"), levels) == levels
    digits = {"DAMAGED 10": 1, "LEVEL 06": 0, "NA": None}
    assert evaluate_expression(spark, first_digit("text"), digits) == digits


def test_normalizes_case_and_whitespace(spark):
    text = " straße \xa0\té "
    assert evaluate_expression(spark, wording("text"), [text]) == {
        text: "STRASSE \xa0\tÉ"
    }
    assert evaluate_expression(spark, plain_label("text"), [text]) == {
        text: "STRASSE É"
    }


def test_trims_ids_and_normalizes_zip_codes(spark):
    # Synthetic values, most of them deliberately corrupted.
    ids = {
        "7": "7",
        "7 1": "7 1",
        "\t7": "7",
        "7\xa0": "7",
        "à": "à",
        " ": None,
        "": None,
    }
    assert evaluate_expression(spark, unpadded("text"), ids) == ids
    zips = {
        "07001": "07001",
        "7001 ": "07001",
        "\xa0701\t": "00701",
        "7001-1234": "07001",
    }
    zips |= {"7O001": "7O001", " NA": " NA", None: None}
    assert evaluate_expression(spark, repaired_zip("text"), zips) == zips


def test_quoted_fields_round_trip(spark):
    values = map("".join, itertools.product(["", "a", " ", ",", '"', "\\"], repeat=3))
    lines = {
        f"{quote_csv_field(value)},x,,{quote_csv_field(value)}": [value, "x", "", value]
        for value in values
    }
    assert evaluate_expression(spark, split_fields(col("text")), lines) == lines
    assert not any(
        evaluate_expression(spark, has_open_quote(col("text")), lines).values()
    )


def test_parses_and_flags_lines_with_unterminated_quotes(spark):
    # Synthetic lines, deliberately truncated.
    long_field = 'a,\\"' * 100_000
    lines = {
        '1,"A, B': ["1", "A, B"],
        '"x","A \\"': ["x", 'A "'],
        '1,"': ["1", ""],
        f'1,"{long_field}': ["1", long_field.replace("\\", "")],
    }
    assert evaluate_expression(spark, split_fields(col("text")), lines) == lines
    assert all(evaluate_expression(spark, has_open_quote(col("text")), lines).values())
