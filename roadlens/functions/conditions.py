"""Row-level predicates on the categorical labels in crash records.

Labels are matched exactly unless noted otherwise. A null label never satisfies a predicate.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, length, upper

from roadlens.functions.numbers import damage_level

# Licence types that entitle their holder to drive.
STANDARD_LICENCE = "DRIVER LICENSE"
VALID_LICENCES = [STANDARD_LICENCE, "COMMERCIAL DRIVER LIC."]

# Body styles classified as cars.
POLICE_CAR = "POLICE CAR"
CAR_STYLES = [
    "PASSENGER CAR, 2-DOOR",
    "PASSENGER CAR, 4-DOOR",
    "SPORT UTILITY VEHICLE",
    POLICE_CAR,
]

# Damage levels above this threshold are severe.
MODERATE_DAMAGE = 4


def is_known(column: str) -> Column:
    """Match labels other than null, 'NA' and 'UNKNOWN'."""
    return ~col(column).isin("NA", "UNKNOWN")


# Persons


def is_male() -> Column:
    return col("prsn_gndr_id") == "MALE"


def is_female() -> Column:
    return col("prsn_gndr_id") == "FEMALE"


def was_driving() -> Column:
    return col("prsn_type_id") == "DRIVER"


def was_killed() -> Column:
    return col("prsn_injry_sev_id") == "KILLED"


def airbag_not_deployed() -> Column:
    return col("prsn_airbag_id") == "NOT DEPLOYED"


def was_unrestrained() -> Column:
    return col("prsn_rest_id") == "NONE"


def alcohol_positive() -> Column:
    return col("prsn_alc_rslt_id") == "Positive"


def has_standard_licence() -> Column:
    return col("drvr_lic_type_id") == STANDARD_LICENCE


def has_valid_licence() -> Column:
    """Match standard and commercial licences."""
    return col("drvr_lic_type_id").isin(VALID_LICENCES)


def is_unlicensed() -> Column:
    return col("drvr_lic_type_id") == "UNLICENSED"


# Vehicles


def has_make() -> Column:
    return col("veh_make_id") != "NA"


def has_full_vin() -> Column:
    """Match VINs of the standard length, which excludes placeholders and truncated values."""
    return length("vin") == 17


def is_two_wheeler() -> Column:
    """Match any motorcycle body style, case-insensitively."""
    return upper("veh_body_styl_id").contains("MOTORCYCLE")


def is_listed_car() -> Column:
    """Exactly one of the car styles, which misses 'POLICE CAR, UNMARKED' and the like."""
    return col("veh_body_styl_id").isin(CAR_STYLES)


def is_car() -> Column:
    """Match ``CAR_STYLES`` or any body style starting with 'POLICE CAR'."""
    return is_listed_car() | col("veh_body_styl_id").startswith(POLICE_CAR)


def hit_and_run() -> Column:
    return col("veh_hnr_fl") == "Y"


def is_insured() -> Column:
    return col("fin_resp_type_id").contains("INSURANCE")


def severely_damaged() -> Column:
    """Match vehicles with damage above ``MODERATE_DAMAGE`` on either scale."""
    return damage_level() > MODERATE_DAMAGE


# Charges and damaged property


def mentions_speed() -> Column:
    return col("charge").contains("SPEED")


def nothing_damaged() -> Column:
    """Match 'NONE' entries. Other rows for the same crash may still report damage."""
    return col("damaged_property") == "NONE"
