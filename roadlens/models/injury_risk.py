"""Predict serious or fatal injury from person and vehicle features."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from roadlens.functions import conditions as row
from roadlens.functions.numbers import first_digit, parse_count
from roadlens.models.holdout import TRAINING_END, crashed_before
from roadlens.operators.frames import local_table, union_by_name
from roadlens.operators.joins import lookup
from roadlens.sources.filesystem import glob_paths
from roadlens.sources.schemas import PERSON_KEY, VEHICLE_KEY
from roadlens.sources.scratch import checkpoint, materialize, create_scratch_folder
from roadlens.sources.tables import Source, load_tables

SEVERE_INJURIES = ["KILLED", "SERIOUS INJURY"]


def _person_features() -> dict[str, Column]:
    return {
        "male": row.is_male(),
        "elderly": parse_count("prsn_age").between(65, 120),
        "unrestrained": row.was_unrestrained(),
        "no_airbag": row.airbag_not_deployed(),
        "airbag_deployed": col("prsn_airbag_id").startswith("DEPLOYED"),
        "alcohol": row.alcohol_positive(),
    }


def _vehicle_features() -> dict[str, Column]:
    damage = first_digit("veh_dmag_scl_1_id")
    return {
        "damage": damage,
        "damage_rated": damage.isNotNull() | (col("veh_dmag_scl_1_id") == "NO DAMAGE"),
        "second_damage": first_digit("veh_dmag_scl_2_id"),
        "two_wheeler": row.is_two_wheeler(),
        "speed_contributed": col("contrib_factr_id") == "SPEED",
    }


def _feature_names() -> list[str]:
    return [*_person_features(), *_vehicle_features()]


def injury_examples(spark: SparkSession, source: Source) -> DataFrame:
    """Build one example per person row, with its key, crash time, ``severe`` label and features.

    Injury and death columns are excluded from the features to avoid target leakage.
    """
    persons, units = load_tables(spark, source, "primary_person", "unit")
    injury_col = "prsn_injry_sev_id"
    people = persons.select(
        *PERSON_KEY,
        "crash_ts",
        when(row.is_known(injury_col), col(injury_col).isin(SEVERE_INJURIES)).alias(
            "severe"
        ),
        *(expr.cast("int").alias(name) for name, expr in _person_features().items()),
    )
    vehicles = units.groupBy(VEHICLE_KEY).agg(
        *(
            F.max(expr.cast("int")).alias(name)
            for name, expr in _vehicle_features().items()
        )
    )
    return lookup(people, vehicles, VEHICLE_KEY).fillna(0, _feature_names())


def train_injury_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to labelled examples.

    Examples are deduplicated so that a heavily duplicated report cannot dominate the fit. Rows with
    the same features and label are then aggregated into one weighted row. All features are single
    digits or flags, so the training set has bounded size regardless of input volume. A pseudo-count
    of 0.5 is added for each class so that the model can be fitted even if one class is absent.
    """
    feature_cols = _feature_names()
    prior = local_table(
        examples.sparkSession, [(0, 0.5), (1, 0.5)], "label int, count double"
    )
    label = col("severe").cast("int").alias("label")
    weighted = examples.distinct().groupBy(*feature_cols, label).count()
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(
        checkpoint(union_by_name(weighted, prior).fillna(0))
    )


def score_injury_risk(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each example's key, label and predicted ``risk`` of serious or fatal injury."""
    risk = vector_to_array("probability")[1]
    return model.transform(examples).select(*PERSON_KEY, "severe", risk.alias("risk"))


def injury_severity_prediction(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Train on labelled rows before ``training_end`` and score all other rows, labelled or not.

    The model is saved to ``output/model``; an existing model is never overwritten. To score new
    reports, load it with ``PipelineModel.load`` and pass it and their :func:`injury_examples` to
    :func:`score_injury_risk`.
    """
    path = f"{output or create_scratch_folder(spark, 'injury')}/model"
    if glob_paths(spark, path):
        raise FileExistsError(f"There is already a model at {path}")
    examples = materialize(injury_examples(spark, source))
    is_training = col("severe").isNotNull() & crashed_before(training_end)
    train_injury_model(examples.filter(is_training)).save(path)
    # Reload the model: the fitted one references the SparkSession, which may not serialize to tasks.
    return score_injury_risk(PipelineModel.load(path), examples.filter(~is_training))
