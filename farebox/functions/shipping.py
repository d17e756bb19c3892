"""Making Python functions run on executors that do not have this package
installed: functions of a registered module are pickled by value (with the
module globals they use) instead of by import path."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def pickle_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
