"""Tests for query formulas and business rules, using synthetic rows and hand-computed results."""

from datetime import date, datetime
from math import sqrt

import pytest

from roadlens.jobs.derived_tables import injury_history_table
from roadlens.plans import outcomes, quality, risk_factors
from tests.tables import bag, make_records, write_tables

MONDAY = datetime(2022, 1, 3, 8)
TUESDAY = datetime(2022, 1, 4)
SUNDAY = datetime(2022, 1, 9, 23)


def test_fault_ratio_uses_corrected_reports(spark, tmp_path):
    units = make_records(
        "crash_id unit_nbr contrib_factr_id received_ts",
        *[(crash, "1", "SPEED", MONDAY) for crash in "abcde"],
        *[(crash, "2", "NONE", MONDAY) for crash in "abce"],
        # A correction reassigns fault in crash c, both units are at fault in d, and e has three units.
        *[("c", "1", "NONE", TUESDAY), ("c", "2", "DRINK", TUESDAY)],
        *[("d", "2", "DRINK", MONDAY), ("e", "3", "NONE", MONDAY)],
    )
    drivers = [
        (crash, *driver, "DRIVER")
        for crash in "abcde"
        for driver in [("1", "19"), ("2", "45")]
    ]
    persons = make_records("crash_id unit_nbr prsn_age prsn_type_id", *drivers)
    folder = write_tables(tmp_path, unit=units, primary_person=persons)
    result = risk_factors.fault_ratio_by_age(spark, folder)
    assert bag(result) == bag([(10, 2, 1, 2.0), (40, 1, 2, 0.5)])


def test_restraint_effectiveness(spark, tmp_path):
    # Weighted deaths are 1 * 1/3 + 0 * 1/2 (belted) and 1 * 2/3 + 1 * 1/2 (unbelted), a ratio of 2/7.
    occupants = [
        ("a", "BELT", "KILLED"),
        ("a", "BELT", "NOT INJURED"),
        ("a", "NONE", "KILLED"),
    ]
    occupants += [
        ("b", "BELT", "NOT INJURED"),
        ("b", "NONE", "KILLED"),
        ("b", "NONE", "UNKNOWN"),
    ]
    occupants += [("alone", "BELT", "KILLED")]
    rows = [(*person, "1", str(number)) for number, person in enumerate(occupants)]
    persons = make_records(
        "crash_id prsn_rest_id prsn_injry_sev_id unit_nbr prsn_nbr", *rows, rows[0]
    )
    folder = write_tables(tmp_path, primary_person=persons)
    result = risk_factors.restraint_effectiveness(spark, folder).collect()
    assert result == [("BELT", 2, 1, 2, pytest.approx(2 / 7))]


def test_alcohol_hotspots_adjust_for_crash_volume(spark, tmp_path):
    # 10% of the 200 crashes involve alcohol, so the expected count for a ZIP with 10 crashes is 1.
    zips = {"00001": (8, 2), "00002": (11, 178), "00003": (1, 0)}
    alcohol_tests = [
        (z, r)
        for z, (pos, na) in zips.items()
        for r in ["Positive"] * pos + ["NA"] * na
    ]
    rows = [(str(crash), *test) for crash, test in enumerate(alcohol_tests)]
    persons = make_records(
        "crash_id drvr_zip prsn_alc_rslt_id", *rows, ("0", "00001-1234", "Positive")
    )
    result = risk_factors.alcohol_zip_hotspots(
        spark, write_tables(tmp_path, primary_person=persons)
    )
    assert result.collect() == [
        ("00001", 10, 8, 1.0, pytest.approx(sqrt(8) + 3 - sqrt(5)))
    ]


def test_report_arrival_lag_uses_calendar_months(spark, tmp_path):
    crash_ts = datetime(2022, 1, 31, 23)
    arrivals = [
        crash_ts,
        datetime(2022, 2, 1),
        datetime(2022, 2, 28),
        datetime(2023, 1, 1),
        None,
    ]
    units = make_records(
        "crash_ts received_ts", *((crash_ts, arrival) for arrival in arrivals)
    )
    result = quality.report_arrival_by_month(spark, write_tables(tmp_path, unit=units))
    expected = [(0, 1, 0.25), (1, 2, 0.75), (12, 1, 1.0)]
    assert bag(result) == bag((date(2022, 1, 1), *row) for row in expected)


def test_crash_is_counted_once_at_its_earliest_hour(spark, tmp_path):
    persons = make_records(
        "crash_id crash_ts prsn_injry_sev_id prsn_alc_rslt_id",
        *[("1", MONDAY, "KILLED", "NA"), ("1", TUESDAY, "KILLED", "Positive")],
        *[
            ("2", MONDAY, None, None),
            ("3", SUNDAY, None, None),
            ("4", None, "KILLED", None),
        ],
    )
    charges = make_records(
        "crash_id charge", ("3", "SPEEDING"), ("3", "SPEEDING"), ("2", "DUI")
    )
    folder = write_tables(tmp_path, primary_person=persons, charges=charges)
    result = outcomes.crashes_by_hour_of_week(spark, folder)
    assert bag(result) == bag([(1, 8, 2, 1, 1, 0), (7, 23, 1, 0, 0, 1)])


def test_detects_whitespace_padded_ids_in_either_or_both_tables(spark, tmp_path):
    units = ["1", "1", "1 ", "2\xa0", "3", " ", None]
    damages = ["1", "\t2", "\t2", "03", "", None]
    rows = ([{"crash_id": crash} for crash in crashes] for crashes in (units, damages))
    folder = write_tables(tmp_path, **dict(zip(("unit", "damages"), rows)))
    assert bag(quality.crash_id_mismatches(spark, folder)) == bag(
        [
            ("damages", "1", "1 ", 1, 1, 1, False),
            ("damages", "\t2", "2\xa0", 2, 1, 2, True),
        ]
    )


def test_reverting_to_earlier_injury_status_creates_new_version(spark, tmp_path):
    days = [datetime(2022, 1, day) for day in range(1, 5)]
    reports = [
        (None, None, days[0]),
        (None, None, days[1]),
        ("SERIOUS INJURY", "0", days[2]),
    ]
    reports += [("KILLED", "1", days[2]), (None, None, days[3]), ("KILLED", "1", None)]
    columns = "crash_id unit_nbr prsn_nbr prsn_injry_sev_id death_cnt received_ts"
    persons = make_records(columns, *(("1", "1", "1", *report) for report in reports))
    result = injury_history_table(
        spark, write_tables(tmp_path, primary_person=persons)
    ).collect()
    assert sorted(row[3:] for row in result) == [
        (1, None, None, days[0], days[2]),
        (2, "KILLED", "1", days[2], days[3]),
        (3, None, None, days[3], None),
    ]
