"""Operators that prepare text, conversations and embeddings as training data."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's code with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
