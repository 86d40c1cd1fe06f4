"""Gleanery: Spark jobs that turn raw exports, saved web pages, case files and audio into tables."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few helpers used in tasks are serialized with them and executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
