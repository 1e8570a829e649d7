"""Shipping the code of pandas functions to executors.

Functions passed to ``mapInPandas`` or ``applyInPandas`` are pickled on the driver and run in
executor Python workers. Registering their modules for pickling by value sends the code with
the job, so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_job(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when they are sent to executors."""
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
