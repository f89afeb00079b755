"""Make the task-side decoding functions available to Python workers.

The functions that run inside `mapInPandas` live in small modules with no
imports from this package at call time.  Registering those modules with
cloudpickle makes Spark ship their code with each task, so executors need
only pandas and the standard library, not an installed copy of this package.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle

_registered: set[str] = set()


def ship_by_value(module: ModuleType) -> None:
    if module.__name__ not in _registered:
        cloudpickle.register_pickle_by_value(module)
        _registered.add(module.__name__)
