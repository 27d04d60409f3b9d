"""Registry of the queries and jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roadlens.jobs import (
    charge_files,
    cleaning,
    derived_tables,
    monthly,
    report,
    sharing,
    storage,
)
from roadlens.models import (
    body_styles,
    damage_strength,
    fatality_odds,
    injury_risk,
    offences,
    zip_profiles,
)
from roadlens.plans import (
    analyses,
    drilldown,
    estimates,
    listings,
    outcomes,
    patterns,
    quality,
    questions,
    risk_factors,
)
from roadlens.streaming import registers, totals, withdrawals

Query = Callable[..., DataFrame]

_MODULES = [
    *(analyses, questions, drilldown, listings, quality),
    *(outcomes, risk_factors, estimates, patterns),
    *(report, storage, charge_files, cleaning, derived_tables, monthly, sharing),
    *(totals, withdrawals, registers),
    *(fatality_odds, damage_strength, injury_risk, body_styles, zip_profiles, offences),
]


def _requires_only_source(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "source"]


def all_queries() -> dict[str, Query]:
    """Return the public functions that require only ``spark`` and ``source``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _requires_only_source(function)
    }


def writes_output(query: Query) -> bool:
    """Return whether a query is a job that writes its own results to an ``output`` directory."""
    return "output" in inspect.signature(query).parameters
