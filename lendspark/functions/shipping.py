"""Sending Python functions that run inside Spark tasks.

Functions handed to ``applyInPandas`` and similar APIs are pickled on the driver. By default
a function from an installed module is pickled by name, and every executor must then be able
to import this package. Registering a module to be pickled by value ships its functions' code
with the task instead, so the jobs also run where the package is only on the driver.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
