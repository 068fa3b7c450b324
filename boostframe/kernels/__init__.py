"""Vectorised helpers that run inside Spark tasks, one Arrow batch at a time.

They are pickled by value with each task, so executors need NumPy and PyArrow installed but not this package.
They must therefore import nothing from the package except each other and `boostframe.ensemble`.

Lookups pass `mode="wrap"` to `take` because it is the fastest mode and their indices are always in range.
"""

import sys

from pyspark import cloudpickle

from boostframe import ensemble

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(ensemble)
