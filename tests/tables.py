"""Helpers for building small crash tables and comparing results with reference SQL."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from roadlens.sources.schemas import CHARGE_LINES, COLUMNS, TABLES, schema_of

_SCHEMAS = {name: to_arrow_schema(schema_of(name)) for name in TABLES} | {
    CHARGE_LINES: pa.schema(
        {"file_id": "int64", "line_nbr": "int64", "line_text": "string"}
    )
}


def add_file(folder: Path | str, table: str, rows: Sequence[dict]) -> Path:
    """Append one Parquet file to a table. Columns missing from a row are written as null."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), _SCHEMAS[table]), part_file)
    return part_file


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all tables to a folder. Tables that are not provided are written empty."""
    for name in _SCHEMAS:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert rows to dictionaries keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in a folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def fetch_rows(folder: Path | str, sql: str) -> list[tuple]:
    return connect_duckdb(folder).execute(sql).fetchall()


def bag(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as an unordered multiset, with floats rounded to 11 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(f"{v:.10e}" if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_matches_sql(actual_df: DataFrame, folder: Path | str, sql: str) -> None:
    expected = connect_duckdb(folder).execute(sql)
    assert actual_df.columns == [column[0] for column in expected.description]
    assert bag(actual_df) == bag(expected.fetchall())


# All values below are synthetic test data, and many are deliberately corrupted.
_MISSING_VALUES = [None, "", " ", "NA", "UNKNOWN"]
_COUNT_STRINGS = [
    "0",
    "1",
    "2",
    "3",
    "10",
    " 3 ",
    "03",
    "+4",
    "-1",
    "2.9",
    "3.",
    "0.5",
    "-0.5",
    "x",
]
_COUNT_STRINGS += [
    "two",
    "1e1",
    ".5",
    "3\n",
    "\t3",
    "٣",
    "999999999",
    "99999999999",
    *_MISSING_VALUES,
]
_DAMAGE = [
    "DAMAGED 1 LOWEST",
    "DAMAGED 4",
    "DAMAGED 5",
    "DAMAGED 7 HIGHEST",
    "DAMAGED 3 TO 5",
]
_DAMAGE += [
    "DAMAGED 10",
    "LEVEL 06",
    "2147483647",
    "2147483648",
    "NO DAMAGE",
    "INVALID VALUE",
]
_STATES = [f"State {number}" for number in range(28)] + [
    "state  1",
    "Ünland",
    None,
    *_MISSING_VALUES,
]
_STYLES = [
    "PASSENGER CAR, 4-DOOR",
    "PASSENGER CAR, 2-DOOR",
    "SPORT UTILITY VEHICLE",
    "POLICE CAR",
]
_STYLES += [
    "POLICE CAR, UNMARKED",
    "POLICE\xa0CAR",
    "MOTORCYCLE",
    "Straßen-motorcycle",
    *_MISSING_VALUES,
]
_FREE_TEXT = [
    '6" PIPE, BENT',
    "SIGN\\POST\\",
    'A\\"B',
    "TWO\nLINES",
    "CR\r\nLF",
    " PADDED ",
    "#1",
]
_FREE_TEXT += ["LONG, " * 1_500, "CAFÉ \U0001f697", *_MISSING_VALUES]
# Timestamps around the DST gap and overlap, month ends, and the training cutoff.
_TIMES = [
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 11, 6, 1, 30),
    datetime(2023, 7, 1),
]
_TIMES += [datetime(2022, 2, 28, 23, 59, 59, 999_999), datetime(2022, 4, 12, 2, 30)]
_TIMES += [datetime(2022, 4, 12, 2, 30) + timedelta(microseconds=1), None]
_VALUES_BY_COLUMN = {
    "crash_id": [str(number) for number in range(1, 150)]
    + ["HOT"] * 75
    + ["7 ", "", None, None],
    "unit_nbr": ["1", "1", "1", "2", "2", "2", "3", "01", None],
    "prsn_nbr": ["1", "1", "1", "2", None],
    "vin": [f"VIN{number:014}" for number in range(120)]
    + ["\U0001f697" * 17, "SHORT", *_MISSING_VALUES] * 20,
    "veh_make_id": [
        "ALDA",
        "BRIO",
        "CORV",
        "DUNE",
        "ELMO",
        "alda",
        "Ａ",
        "\U0001f697",
        *_MISSING_VALUES,
    ],
    "veh_body_styl_id": _STYLES,
    "veh_color_id": [f"COLOR {number}" for number in range(12)]
    + ["color\t1", None, *_MISSING_VALUES],
    "veh_mod_year": ["2018", "9999", *_MISSING_VALUES],
    "veh_lic_state_id": _STATES,
    "veh_hnr_fl": ["Y", "Y", "N", "y", "Y ", None],
    "fin_resp_type_id": [
        "PROOF OF INSURANCE",
        "INSURANCE BINDER",
        "insurance",
        "BOND",
        None,
    ],
    "veh_dmag_scl_1_id": _DAMAGE + _MISSING_VALUES,
    "veh_dmag_scl_2_id": _DAMAGE + _MISSING_VALUES,
    "contrib_factr_id": ["SPEED", "DRINK", "NONE", *_MISSING_VALUES],
    "tot_injry_cnt": _COUNT_STRINGS,
    "death_cnt": _COUNT_STRINGS,
    "crash_ts": _TIMES,
    "received_ts": _TIMES,
    "prsn_type_id": ["DRIVER", "DRIVER", "DRIVER", "PASSENGER", "driver", None],
    "prsn_age": ["17", "70", "999", *_MISSING_VALUES],
    "prsn_gndr_id": [
        "MALE",
        "MALE",
        "MALE",
        "MALE",
        "FEMALE",
        "female",
        "UNKNOWN",
        None,
    ],
    "prsn_ethnicity_id": ["GROUP A", "GROUP B", *_MISSING_VALUES],
    "prsn_injry_sev_id": ["KILLED"] * 4
    + ["SERIOUS INJURY", "NOT INJURED", "killed", *_MISSING_VALUES],
    "prsn_airbag_id": [
        "NOT DEPLOYED",
        "NOT DEPLOYED",
        "NOT  DEPLOYED",
        "DEPLOYED",
        None,
    ],
    "prsn_rest_id": ["BELT", "NONE", None],
    "prsn_alc_rslt_id": ["Positive", "Positive", "POSITIVE", "Negative", None],
    "drvr_lic_type_id": ["DRIVER LICENSE"] * 3
    + ["COMMERCIAL DRIVER LIC.", "UNLICENSED", *_MISSING_VALUES],
    "drvr_lic_state_id": _STATES + ["State 1"] * 10,
    "drvr_zip": [f"0700{digit}" for digit in range(8)]
    + ["7001", "07001-1234", " 07001", *_MISSING_VALUES],
    "charge": ["SPEEDING", "UNSAFE SPEED", "speeding ", "NO COVER", "straße"] * 3
    + _FREE_TEXT,
    "citation_nbr": ["PENDING", "007", None],
    "damaged_property": ["NONE"] * 10 + ["NONE SEEN", "none", *_FREE_TEXT],
    "drvr_lic_endors_id": ["MOTORCYCLE", "PUPILS", "NONE", *_MISSING_VALUES],
    "drvr_lic_restric_id": [
        "DAYLIGHT ONLY",
        "WORK TRIPS, SEE ORDER",
        "NONE",
        *_MISSING_VALUES,
    ],
}
_HEADERS = [
    "CRASH_ID,UNIT_NBR,PRSN_NBR,CHARGE,CITATION_NBR",
    'citation_nbr,"Charge",desk,crash_id,CHARGE',
    "CRASH_ID,OFFENCE",
    "DESK," * 40 + "CRASH_ID,CHARGE",
    "",
    None,
]
_LINES = [
    "1,2,3,4,5",
    '1,2,3,"A, B",C',
    '"7",,"",4," X "',
    '1,2,3,"A \\"B\\"",5',
    '1,2,3,"CUT, SH',
]
_LINES += [
    '1,"ENDS \\"',
    '1,"',
    " 1,2,3,4,5",
    "1,2",
    "1,2,3,4,5,6",
    ",,,,",
    "",
    "  ",
    "\t",
]
_LINES += ["1," * 41 + "WIDE", '1,2,3,"' + 'LONG, \\"' * 3_000 + '",5', "٣,2,3,É,5"]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate random edge-case rows, skewed so a third of each table has crash_id 'HOT'."""
    rng = random.Random(seed)
    tables = {}
    for name, columns in COLUMNS.items():
        rows = [
            {column: rng.choice(_VALUES_BY_COLUMN[column]) for column in columns}
            for _ in range(500)
        ]
        redelivered = [
            row | {"received_ts": rng.choice(_TIMES)} for row in rng.sample(rows, 20)
        ]
        tables[name] = rows + rng.sample(rows, 20) + redelivered + [{}, {}]
    tables[CHARGE_LINES] = [
        {"file_id": file_id, "line_nbr": line_nbr, "line_text": line}
        for file_id, header in enumerate(_HEADERS)
        for line_nbr, line in enumerate([header, *_LINES, header, _LINES[0]], start=1)
        if line is not None
    ]
    return tables
