"""Operators for preparing text corpora: counting, fingerprinting, deduplicating, mixing and sharding documents."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks are sent whole, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
