"""Bradley-Terry ratings of vehicle makes, based on relative damage in two-vehicle crashes.

A make of strength s takes less damage than one of strength t with probability s / (s + t). As a
prior, every make gets one win and one loss against strength 1, which fixes the scale and keeps
ratings finite for makes that always won or always lost.

The model is fitted with Newton-CG regardless of the number of makes. Pairwise results stay in
Spark, and each pass transfers only a few values per make to and from the driver.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    expr,
    from_json,
    lit,
    struct,
    when,
)

from roadlens.functions import conditions as row
from roadlens.functions.numbers import parse_damage_level
from roadlens.models.newton import (
    LinearMap,
    conjugate_gradients,
    minimise_logistic_loss,
    sigmoid,
)
from roadlens.operators.frames import local_table
from roadlens.operators.ranking import add_global_row_number
from roadlens.sources.scratch import materialize
from roadlens.sources.tables import Source, load_table

# Maximum relative error between a make's expected and observed wins.
_TOLERANCE = 1e-9


def count_pairwise_wins(units: DataFrame) -> DataFrame:
    """Return the ``count`` of crashes where a ``winner`` make took less damage than a ``loser``.

    A contest is a crash with exactly two vehicle rows whose makes and damage levels are known
    and differ. Other crashes are ignored.
    """
    damage_col = "veh_dmag_scl_1_id"
    level = when(col(damage_col) == "NO DAMAGE", 0).otherwise(
        parse_damage_level(damage_col)
    )
    vehicle = when(
        row.has_make() & col("level").isNotNull(), struct("level", "veh_make_id")
    )
    return (
        units.dropna(subset="crash_id")
        .withColumn("level", level)
        .groupBy("crash_id")
        .agg(
            count("*").alias("rows"),
            F.min(vehicle).alias("low"),
            F.max(vehicle).alias("high"),
        )
        .filter(
            "rows = 2 AND low.level < high.level AND low.veh_make_id != high.veh_make_id"
        )
        .groupBy(
            col("low.veh_make_id").alias("winner"),
            col("high.veh_make_id").alias("loser"),
        )
        .count()
    )


def _difference_from_opponent(values: np.ndarray) -> Column:
    """Return the make's value minus its opponent's value for each matchup row."""
    values_array = from_json(lit(json.dumps(values.tolist())), "array<double>")
    return element_at(values_array, col("own")) - element_at(values_array, col("other"))


def _sums_per_make(matchups: DataFrame, *exprs: Column) -> list[np.ndarray]:
    sums = matchups.groupBy("own").agg(
        *(F.sum(e).alias(f"sum_{n}") for n, e in enumerate(exprs))
    )
    return list(np.array(sorted(sums.collect())).T[1:])


def _fit_strengths(matchups: DataFrame) -> np.ndarray:
    """Fit strengths so that each make's expected wins equal its observed wins."""
    (wins,) = _sums_per_make(matchups, col("wins"))

    def compute_derivatives(
        rating: np.ndarray,
    ) -> tuple[np.ndarray, tuple[LinearMap, LinearMap]]:
        rated = matchups.withColumn("lead", _difference_from_opponent(rating))
        p_win = expr("1 / (1 + exp(-lead))")
        p_loss = expr("1 / (1 + exp(lead))")
        variance = col("contests") * p_win * p_loss
        residual = (col("contests") - col("wins")) * p_win - col("wins") * p_loss
        gradient, diagonal = _sums_per_make(rated, residual, variance)
        prior_curvature = 2 * sigmoid(rating) * sigmoid(-rating)

        def matvec(vector: np.ndarray) -> np.ndarray:
            return (
                _sums_per_make(rated, variance * _difference_from_opponent(vector))[0]
                + prior_curvature * vector
            )

        def precondition(vector: np.ndarray) -> np.ndarray:
            # Only the prior constrains a uniform shift of all ratings.
            return (
                vector / (diagonal + prior_curvature)
                + vector.sum() / prior_curvature.sum()
            )

        return gradient + 2 * sigmoid(rating) - 1, (matvec, precondition)

    rating = minimise_logistic_loss(compute_derivatives, len(wins), conjugate_gradients)
    error = np.abs(compute_derivatives(rating)[0] / (wins + 1)).max()
    if not error <= _TOLERANCE:
        raise ArithmeticError(f"The strengths miss their equations by {error:.1e}")
    return np.exp(rating)


def make_damage_strength(spark: SparkSession, source: Source) -> DataFrame:
    """Return each make's contest count, win count and opponent-adjusted strength."""
    stack_expr = (
        "stack(2, winner, loser, count, loser, winner, 0L) AS (veh_make_id, met, wins)"
    )
    pairwise_wins = count_pairwise_wins(load_table(spark, source, "unit"))
    matchups = materialize(pairwise_wins.selectExpr(stack_expr, "count AS contests"))
    totals = [F.sum(metric).alias(metric) for metric in ("contests", "wins")]
    makes = add_global_row_number(
        matchups.groupBy("veh_make_id").agg(*totals), ["veh_make_id"], "own"
    )
    make_index = makes.select("veh_make_id", "own")
    indexed = matchups.join(make_index, "veh_make_id").join(
        make_index.toDF("met", "other"), "met"
    )
    strengths = [] if makes.isEmpty() else _fit_strengths(materialize(indexed)).tolist()
    strengths_df = local_table(
        spark, list(enumerate(strengths, start=1)), "own int, strength double"
    )
    return makes.join(strengths_df, "own").drop("own")
