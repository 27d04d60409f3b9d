"""Adjusted fatality odds ratios for crash risk factors."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from roadlens.functions import conditions as row
from roadlens.functions.aggregates import any_row
from roadlens.functions.numbers import first_digit
from roadlens.models.newton import minimise_logistic_loss, sigmoid
from roadlens.operators.counting import keys_where
from roadlens.operators.frames import local_table
from roadlens.operators.joins import find_hot_keys, lookup
from roadlens.sources.schemas import VEHICLE_KEY
from roadlens.sources.tables import Source, load_tables

TERMS = [
    "male",
    "no_airbag",
    "unrestrained",
    "alcohol",
    "speeding",
    "two_wheeler",
    "severe_damage",
]


def outcomes_by_circumstances(spark: SparkSession, source: Source) -> DataFrame:
    """Count people with known injury severity, and deaths, per combination of terms (up to 128)."""
    persons, units, charges = load_tables(
        spark, source, "primary_person", "unit", "charges"
    )
    people = persons.filter(row.is_known("prsn_injry_sev_id")).select(
        *VEHICLE_KEY,
        row.was_killed().alias("killed"),
        row.is_male().alias("male"),
        row.airbag_not_deployed().alias("no_airbag"),
        row.was_unrestrained().alias("unrestrained"),
        row.alcohol_positive().alias("alcohol"),
    )
    has_severe_damage = first_digit("veh_dmag_scl_1_id") > row.MODERATE_DAMAGE
    vehicles = (
        units.filter(row.is_two_wheeler() | has_severe_damage)
        .groupBy(VEHICLE_KEY)
        .agg(
            any_row(row.is_two_wheeler()).alias("two_wheeler"),
            any_row(has_severe_damage).alias("severe_damage"),
        )
    )
    speeding_crash_ids = keys_where(charges, row.mentions_speed(), "crash_id")
    crashes = speeding_crash_ids.withColumn("speeding", lit(True))
    hot_keys = find_hot_keys(people, ["crash_id"])
    return (
        lookup(
            lookup(people, vehicles, VEHICLE_KEY), crashes, ["crash_id"], hot=hot_keys
        )
        .fillna(False, TERMS)
        .groupBy(TERMS)
        .agg(count("*").alias("people"), count_if("killed").alias("killed"))
    )


def _fit(
    design: np.ndarray, totals: np.ndarray, killed: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a ridge logistic regression to grouped counts. The intercept is not penalised."""
    ridge = 2 * penalty * totals.sum() * np.diag([0] + [1] * len(TERMS))

    def compute_derivatives(coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        logits = design @ coefficients
        p_death = sigmoid(logits)
        p_survival = sigmoid(-logits)
        gradient = design.T @ ((totals - killed) * p_death - killed * p_survival)
        hessian = (design.T * (totals * p_death * p_survival)) @ design
        return gradient + ridge @ coefficients, hessian + ridge

    return minimise_logistic_loss(compute_derivatives, design.shape[1])


def fatality_odds_model(
    spark: SparkSession, source: Source, penalty: float = 0.00005
) -> DataFrame:
    """Estimate the fatality odds ratio of each risk factor with a single logistic regression.

    The fit minimises the mean loss plus ``penalty`` times the squared coefficients. All terms are
    binary, so the counts per combination are sufficient statistics and the tables do not need to
    be rescanned on each iteration. The ratios are null unless both outcomes occur.
    """
    grouped_rows = outcomes_by_circumstances(spark, source).collect()
    counts = np.array(grouped_rows, dtype=np.int64).reshape(-1, len(TERMS) + 2)
    design = np.insert(counts[:, :-2], 0, 1, axis=1)
    totals, killed = counts[:, -2], counts[:, -1]
    odds_ratios = [None] * design.shape[1]
    if 0 < killed.sum() < totals.sum():
        odds_ratios = np.exp(_fit(design, totals, killed, penalty)).tolist()
    records = zip(
        ["intercept", *TERMS], (totals @ design).tolist(), odds_ratios, strict=True
    )
    return local_table(
        spark, list(records), "term string, person_count bigint, odds_ratio double"
    )
