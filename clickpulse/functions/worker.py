"""Shipping Python code that runs inside tasks.

Functions handed to ``mapInPandas`` / ``applyInPandas`` are pickled on the
driver.  Registering their module for pickling by value sends the code
itself, so executors do not need this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle functions of ``module_name`` by value when they go to executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
