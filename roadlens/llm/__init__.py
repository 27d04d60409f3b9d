"""Operators that turn raw documents and web pages into training data for language models.

Each module implements one DataFrame operator; :mod:`roadlens.llm.queries` applies them to a folder
of tables. Operators read only their documented input columns, so extra columns never cause name
conflicts. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
