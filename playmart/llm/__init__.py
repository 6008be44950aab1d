"""Prepare text corpora for language model training: extract, filter, deduplicate and mix."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only numpy and pyarrow, not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
