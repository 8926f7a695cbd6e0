"""Ship the modules whose functions run inside Python tasks by value.

The structural XML scan and the archive and transport helpers run in Python
workers. Registering their modules with Spark's cloudpickle sends the code
with each task, so executors need no installed copy of this package.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    cloudpickle.register_pickle_by_value(module)
