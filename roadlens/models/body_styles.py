"""Imputation of missing body styles from the VIN and vehicle make."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    length,
    struct,
    substring,
    when,
)

from roadlens.functions import conditions as row
from roadlens.models.holdout import TRAINING_END, crashed_before
from roadlens.operators.joins import lookup_with_auto_broadcast
from roadlens.operators.ranking import top_k
from roadlens.sources.schemas import VEHICLE_KEY
from roadlens.sources.scratch import materialize
from roadlens.sources.tables import Source, load_table

_STYLE_COLUMN = "veh_body_styl_id"


def _with_features(units: DataFrame) -> DataFrame:
    """Add the ``model_code`` and ``make`` feature columns.

    In the VIN standard, characters 1 to 8 encode the manufacturer, model and body, and the rest
    identify the individual vehicle. The make is wrapped in an array so that joins are null-safe.
    """
    model_code = when(length("vin") >= 8, substring("vin", 1, 8))
    return units.withColumns({"model_code": model_code, "make": array("veh_make_id")})


def _fit_rules(counts: DataFrame, feature: str) -> DataFrame:
    """Compute the most frequent style and its confidence per feature value, as ``by_<feature>``.

    Confidence is the style's share with one added to the denominator, which penalizes small samples.
    """
    mode = F.min(struct((-col("rows")).alias("minus_rows"), _STYLE_COLUMN))
    confidence = -mode["minus_rows"] / (F.sum("rows") + 1)
    rule = struct(confidence.alias("confidence"), mode[_STYLE_COLUMN].alias("style"))
    return (
        counts.groupBy(feature, _STYLE_COLUMN)
        .agg(F.sum("count").alias("rows"))
        .groupBy(feature)
        .agg(rule.alias(f"by_{feature}"))
    )


def predict_styles(training: DataFrame, units: DataFrame) -> DataFrame:
    """Add ``predicted_style`` to vehicle rows, using rules fitted on labelled training rows.

    Uses the model code rule or the make rule, whichever has higher confidence. Rows that match
    neither fall back to the most frequent style overall.
    """
    counts = materialize(
        _with_features(training).groupBy("model_code", "make", _STYLE_COLUMN).count()
    )
    global_mode = top_k(
        counts.groupBy(_STYLE_COLUMN).agg(F.sum("count").alias("rows")),
        1,
        "rows",
        _STYLE_COLUMN,
    )
    enriched = _with_features(units)
    for feature in ("model_code", "make"):
        enriched = lookup_with_auto_broadcast(
            enriched, _fit_rules(counts, feature), [feature]
        )
    predicted = coalesce(
        greatest("by_model_code", "by_make")["style"],
        global_mode.select(_STYLE_COLUMN).scalar(),
    )
    return enriched.select(*units.columns, predicted.alias("predicted_style"))


def body_style_imputation(
    spark: SparkSession, source: Source, training_end: date = TRAINING_END
) -> DataFrame:
    """Train on labelled vehicle rows before ``training_end`` and predict body styles for the rest.

    Holdout rows keep their reported style alongside the prediction so accuracy can be evaluated.
    """
    units = load_table(spark, source, "unit")
    is_training = row.is_known(_STYLE_COLUMN).eqNullSafe(True) & crashed_before(
        training_end
    )
    target_units = units.filter(~is_training).select(
        *VEHICLE_KEY, "veh_make_id", _STYLE_COLUMN, "vin"
    )
    return predict_styles(units.filter(is_training), target_units).drop("vin")
