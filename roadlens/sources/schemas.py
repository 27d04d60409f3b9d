"""Schemas of the six source tables. There is no crash table: ``crash_id`` links a crash's rows."""

from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

VEHICLE_KEY = ["crash_id", "unit_nbr"]
PERSON_KEY = [*VEHICLE_KEY, "prsn_nbr"]
CHARGE_FIELDS = [*PERSON_KEY, "charge", "citation_nbr"]

# Event time and arrival time, both in local time. All other columns are strings.
TIME_COLUMNS = ["crash_ts", "received_ts"]

COLUMNS = {
    "unit": [
        *VEHICLE_KEY,
        "vin",
        "veh_make_id",
        "veh_body_styl_id",
        "veh_color_id",
        "veh_mod_year",
        "veh_lic_state_id",
        "veh_hnr_fl",
        "fin_resp_type_id",
        "veh_dmag_scl_1_id",
        "veh_dmag_scl_2_id",
        "contrib_factr_id",
        "tot_injry_cnt",
        "death_cnt",
        *TIME_COLUMNS,
    ],
    "primary_person": [
        *PERSON_KEY,
        "prsn_type_id",
        "prsn_age",
        "prsn_gndr_id",
        "prsn_ethnicity_id",
        "prsn_injry_sev_id",
        "prsn_airbag_id",
        "prsn_rest_id",
        "prsn_alc_rslt_id",
        "death_cnt",
        "drvr_lic_type_id",
        "drvr_lic_state_id",
        "drvr_zip",
        *TIME_COLUMNS,
    ],
    "charges": [*CHARGE_FIELDS, "received_ts"],
    "damages": ["crash_id", "damaged_property"],
    "endorsements": [*VEHICLE_KEY, "drvr_lic_endors_id"],
    "restrictions": [*VEHICLE_KEY, "drvr_lic_restric_id"],
}

TABLES = list(COLUMNS)

# Logical primary keys. Duplicates and corrections can still produce multiple rows per key.
INTENDED_KEYS = {"unit": VEHICLE_KEY, "primary_person": PERSON_KEY}

# Raw lines of delivered CSV files with additional charges: file_id, line_nbr (1-based), line_text.
CHARGE_LINES = "charge_csv_lines"


def schema_of(table_name: str) -> StructType:
    """Return the declared schema of a source table. All columns are nullable."""
    return StructType(
        [
            StructField(
                name, TimestampNTZType() if name in TIME_COLUMNS else StringType()
            )
            for name in COLUMNS[table_name]
        ]
    )
