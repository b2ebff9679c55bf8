"""Making Python code that runs inside tasks available to the Python workers.

Functions defined in this package are pickled by value, so workers need not
have the package installed (a notebook or a job submitted without
``--py-files`` still works). Installing the package on the cluster works too.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark serialises them."""
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
