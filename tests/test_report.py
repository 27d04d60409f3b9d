"""End-to-end tests for the report job, from CSV input to output folders."""

import logging
import re

import pytest
from roadlens.plans import questions
from tests.seven_crashes import CSV, write_inputs
from tests.tables import bag


@pytest.fixture
def inputs(tmp_path):
    return write_inputs(tmp_path)


@pytest.fixture
def root(tmp_path):
    return tmp_path / "report"


def test_questions_match_hand_computed_results(spark, inputs):
    states = questions.states_by_crashes_without_females(spark, inputs)
    assert states.filter("position = 1").collect() == [("Ohio", 2, 1)]
    zips = questions.alcohol_zips_by_crashes(spark, inputs)
    assert zips.collect() == [("07001", 1), ("75004", 1)]
    crashes = questions.severe_crashes_without_property_damage(spark, inputs)
    assert bag(crashes) == bag([("1", 6), ("4", 6)])
    makes = questions.speeding_makes_by_vehicle(spark, inputs)
    assert makes.collect() == [("FORD", 2), ("NA", 1), ("TOYOTA", 1), (None, 1)]
