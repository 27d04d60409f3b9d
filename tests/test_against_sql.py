"""Test that every query with a reference SQL statement returns the same result as that SQL."""

from importlib.resources import files
from pathlib import Path

import pytest

from roadlens.catalog import all_queries
from roadlens.concurrency import map_concurrently
from roadlens.plain_sql import sql_for
from tests.tables import assert_matches_sql, write_tables

QUERIES = {name: query for name, query in all_queries().items() if sql_for(query)}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, sample, awkward, empty, name):
    def check_dataset(folder: str) -> None:
        assert_matches_sql(QUERIES[name](spark, folder), folder, sql_for(QUERIES[name]))

    list(map_concurrently(spark, check_dataset, [sample, awkward, empty]))


def test_every_sql_file_has_a_query():
    sql_names = {path.stem for path in Path(str(files("roadlens"))).rglob("*.sql")}
    assert sql_names == set(QUERIES)


def test_charge_pairs_handles_vehicles_with_many_charges(spark, tmp_path):
    charges = [
        {"crash_id": "1", "unit_nbr": str(step), "charge": f"RULE {number}"}
        for step in (1, 2, 3, 50, 70)
        for number in range(0, 240, step)
    ]
    folder = write_tables(tmp_path, charges=charges)
    query = QUERIES["charge_pairs"]
    assert_matches_sql(query(spark, folder), folder, sql_for(query))
