"""Ship Python fold code to executors by value.

Grouped pandas folds run in executor Python workers. Registering their
module for pickling by value sends the code with the task, so executors need
no installed copy of this package and always run the driver's version.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
