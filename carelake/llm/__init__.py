"""Preparing documents for language-model training: filtering, deduplication, scoring, tokenizing.

Functions of this package that run inside Spark tasks are shipped by value,
so executors need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
