"""Helpers that run inside Spark tasks, on Arrow batches of bounded size.

These modules are pickled by value and sent to executors with each task, so they may import each other but nothing else
from boostframe.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
