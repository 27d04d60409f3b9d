"""Test cleaning against a Python reference implementation, and its effect on the report."""

import re
from collections import Counter
from datetime import datetime

from roadlens.jobs import cleaning
from roadlens.jobs.cleaning import clean_tables, report_sensitivity
from roadlens.plain_sql import sql_for
from roadlens.plans.quality import label_spelling_variants
from roadlens.sources.schemas import COLUMNS, INTENDED_KEYS
from roadlens.sources.tables import load_table
from tests.tables import bag, fetch_rows, make_records, write_tables


def normalize_text(text: str) -> str:
    return re.sub("[ \t\xa0]+", " ", text.upper()).strip(" ")


def expected_cleaned_value(column: str, value):
    if value is not None and column in (
        "fin_resp_type_id",
        "damaged_property",
        "charge",
    ):
        return normalize_text(value)
    if value is not None and column == "crash_id":
        return value.strip(" \t\xa0") or None
    if value is not None and column == "drvr_zip":
        zip_match = re.fullmatch("([0-9]{3,5})(-[0-9]{4})?", normalize_text(value))
        return zip_match[1].zfill(5) if zip_match else value
    return value


def test_cleaned_tables_match_reference_implementation(spark, tables, tmp_path):
    canonical = {
        row[:2]: row[2] for row in fetch_rows(tables, sql_for(label_spelling_variants))
    }
    counts = Counter(
        row[0]
        for row in fetch_rows(tables, "SELECT prsn_ethnicity_id FROM primary_person")
    )
    ranked = sorted(
        counts.keys() - {None}, key=lambda spelling: (-counts[spelling], spelling)
    )
    for label in ranked:
        canonical["prsn_ethnicity_id", label] = next(
            s for s in ranked if normalize_text(s) == normalize_text(label)
        )
    row_counts = clean_tables(spark, tables, str(tmp_path)).collect()
    for name, columns in COLUMNS.items():
        raw_rows, latest_by_key = fetch_rows(tables, f"FROM {name}"), {}
        for values in raw_rows:
            row = {
                cell[0]: canonical.get(cell, expected_cleaned_value(*cell))
                for cell in zip(columns, values)
            }
            key = tuple(row[column] for column in INTENDED_KEYS.get(name, []))
            if not key or None in key:
                key = tuple(
                    row[column] for column in columns if column != "received_ts"
                )
            sort_key = [
                (value is not None, value)
                for value in (row.get("received_ts"), *row.values())
            ]
            latest_by_key[key] = max(sort_key, latest_by_key.get(key, []))
        expected = [
            [value for _, value in sort_key[1:]] for sort_key in latest_by_key.values()
        ]
        assert bag(fetch_rows(tmp_path, f"FROM {name}")) == bag(expected)
        assert (name, len(raw_rows), len(expected)) in row_counts


def test_deduplication_only_compares_rows_with_duplicate_keys(
    spark, tmp_path, monkeypatch
):
    compared_vins = []
    deduplicate = cleaning._without_repeats

    def deduplicate_spy(df, key):
        compared_vins.extend(row.vin for row in df.collect())
        return deduplicate(df, key)

    monkeypatch.setattr(cleaning, "_without_repeats", deduplicate_spy)
    units = make_records(
        "crash_id unit_nbr vin received_ts",
        ("1", "1", "FIRST", datetime(2022, 1, 3)),
        ("1 ", "1", "CORRECTED", datetime(2022, 1, 4)),
        ("1", "2", "ALONE", datetime(2022, 1, 3)),
    )
    units_df = load_table(spark, write_tables(tmp_path, unit=units), "unit")
    cleaned_df = cleaning.clean_table("unit", units_df)
    assert sorted(row.vin for row in cleaned_df.collect()) == ["ALONE", "CORRECTED"]
    assert sorted(compared_vins) == ["CORRECTED", "FIRST"]


def test_sensitivity_shows_effect_of_duplicates_and_spelling_variants(spark, tmp_path):
    monday = datetime(2022, 1, 3)
    tuesday = datetime(2022, 1, 4)
    persons = make_records(
        "crash_id unit_nbr prsn_nbr prsn_gndr_id drvr_lic_state_id received_ts",
        *[("1", "1", "1", "MALE", "Copied", day) for day in (monday, monday, tuesday)],
        ("2", "1", "1", "MALE", "Split", monday),
        ("3", "1", "1", "MALE", "split ", monday),
    )
    actual_df = report_sensitivity(
        spark, write_tables(tmp_path, primary_person=persons)
    )
    assert bag(actual_df) == bag(
        [
            *((analysis, None, None, True, True, 0, 0) for analysis in (1, 2, 4)),
            (5, "Copied", None, True, False, 3, None),
            (5, "Split", None, False, True, None, 2),
        ]
    )


def test_sensitivity_shows_effect_of_case_and_zip_format_on_analyses_8_to_10(
    spark, tmp_path
):
    units = make_records(
        "crash_id veh_make_id veh_body_styl_id veh_color_id fin_resp_type_id veh_dmag_scl_1_id",
        ("1", "ALDA", "POLICE CAR", "RED", "proof of insurance", "DAMAGED 6"),
        ("2", "ALDA", "POLICE CAR", "RED", "INSURANCE BINDER", "DAMAGED 5"),
    )
    persons = make_records(
        "crash_id drvr_zip prsn_alc_rslt_id drvr_lic_type_id drvr_lic_state_id",
        ("1", "7001", "Positive", "DRIVER LICENSE", "Ohio"),
        ("2", "07001-1234", "Positive", "DRIVER LICENSE", "Ohio"),
    )
    folder = write_tables(
        tmp_path,
        unit=units,
        primary_person=persons,
        charges=make_records(
            "crash_id charge", ("1", "SPEEDING"), ("2", "unsafe speed")
        ),
        damages=make_records(
            "crash_id damaged_property", ("1", "NONE"), ("2", "None ")
        ),
    )
    assert bag(report_sensitivity(spark, folder).filter("analysis >= 8")) == bag(
        [
            (8, "7001", None, True, False, 1, None),
            (8, "07001-1234", None, True, False, 1, None),
            (8, "07001", None, False, True, None, 2),
            (9, "1", None, False, True, None, None),
            (9, "2", None, False, True, None, None),
            (10, "ALDA", None, True, True, 1, 2),
        ]
    )
