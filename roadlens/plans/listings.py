"""Detail listings of the rows and crashes behind the report's joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, lit

from roadlens.functions import conditions as row
from roadlens.functions.text import unpadded
from roadlens.operators.counting import keys_where, product_of_counts
from roadlens.operators.frames import union_by_name
from roadlens.operators.joins import join_many_to_many, join_on_expressions, lookup
from roadlens.operators.ranking import most_frequent_labels, top_k
from roadlens.sources.schemas import PERSON_KEY, VEHICLE_KEY
from roadlens.sources.tables import Source, load_table, load_tables


def unit_person_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return all (vehicle, person) row pairs per crash, flagging each person's own vehicle.

    This query outputs every pair, so skewed crashes are distributed across multiple tasks. The
    analyses only count these pairs and never materialize them.
    """
    units, persons = load_tables(spark, source, "unit", "primary_person")
    pairs = join_many_to_many(
        units.select(*VEHICLE_KEY, "veh_make_id", "veh_body_styl_id"),
        persons.select(
            *PERSON_KEY, "prsn_ethnicity_id", "prsn_injry_sev_id"
        ).withColumnRenamed("unit_nbr", "person_unit_nbr"),
        ["crash_id"],
    )
    is_own_vehicle = coalesce(col("unit_nbr") == col("person_unit_nbr"), lit(False))
    return pairs.withColumn("own_vehicle", is_own_vehicle)


def crash_join_fanout(spark: SparkSession, source: Source, k: int = 100) -> DataFrame:
    """Return the top k crashes by (charge, person, vehicle) triples, with their share of the total.

    Identifies skewed join keys, such as pile-ups or a placeholder crash id, whose fan-out can
    dominate a ranking by triples.
    """
    tables = {
        "charge_rows": "charges",
        "person_rows": "primary_person",
        "unit_rows": "unit",
    }
    tagged_tables = (
        load_table(spark, source, table).select("crash_id", lit(True).alias(count_col))
        for count_col, table in tables.items()
    )
    crashes = (
        union_by_name(*tagged_tables)
        .dropna(subset="crash_id")
        .groupBy("crash_id")
        .agg(*(count(count_col).alias(count_col) for count_col in tables))
        .filter(least(*tables) > 0)
        .withColumn("triples", product_of_counts(*tables))
    )
    total_triples = crashes.agg(F.sum("triples").cast("double")).scalar()
    return top_k(crashes, k, "triples", "crash_id").withColumns(
        {
            "triples": col("triples").cast("bigint"),
            "share": col("triples") / total_triples,
        }
    )


def crash_gender_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count male and female person rows per crash, treating null crash ids as one group."""
    return (
        load_table(spark, source, "primary_person")
        .groupBy("crash_id")
        .agg(
            count_if(row.is_male()).alias("male"),
            count_if(row.is_female()).alias("female"),
        )
    )


def persons_in_crashes_without_females(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return the person rows from crashes involving no females, as counted in analysis 5."""
    persons = (
        load_table(spark, source, "primary_person")
        .select(*PERSON_KEY, "prsn_gndr_id", "drvr_lic_state_id")
        .dropna(subset="crash_id")
    )
    crashes_with_females = keys_where(persons, row.is_female(), "crash_id")
    return lookup(persons, crashes_with_females, ["crash_id"], "left_anti")


def units_in_top_colors_and_states(
    spark: SparkSession, source: Source, colors: int = 10, states: int = 25
) -> DataFrame:
    """Return the vehicle rows whose colour and plate state are both among the most frequent."""
    units = load_table(spark, source, "unit")
    return (
        units.join(
            most_frequent_labels(units, colors, "veh_color_id"),
            "veh_color_id",
            "left_semi",
        )
        .join(
            most_frequent_labels(units, states, "veh_lic_state_id"),
            "veh_lic_state_id",
            "left_semi",
        )
        .select(*VEHICLE_KEY, "veh_make_id", "veh_color_id", "veh_lic_state_id")
    )


def persons_with_their_vehicles(spark: SparkSession, source: Source) -> DataFrame:
    """Join each person row to every report of its vehicle, ignoring padding in the join keys.

    The output keeps the raw crash id and vehicle number from both sides.
    """
    persons, units = load_tables(spark, source, "primary_person", "unit")
    key_mapping = {"crash_id": "unit_crash_id", "unit_nbr": "unit_unit_nbr"}
    return join_on_expressions(
        persons.select(*PERSON_KEY, "prsn_ethnicity_id"),
        units.select(*key_mapping, "veh_body_styl_id").withColumnsRenamed(key_mapping),
        [
            (unpadded(left_key), unpadded(right_key))
            for left_key, right_key in key_mapping.items()
        ],
    )
