"""Preparing text corpora for training: filtering, deduplication, scans,
formatting, tokenising and search, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors together with the tasks
# that call them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
