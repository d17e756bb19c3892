"""Operations for preparing text corpora: auditing, filtering, deduplicating,
decontaminating, sharding and tokenizing documents and web pages.

Their functions run in Python workers. Where the workers will not find this package on
their path, the functions are sent to them by value."""

import os
import site
import sys

from pyspark import cloudpickle

_root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
_found = {os.path.realpath(p) for p in (os.getcwd(), *os.environ.get("PYTHONPATH", "").split(os.pathsep), *site.getsitepackages()) if p}
if os.path.realpath(_root) not in _found:
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
