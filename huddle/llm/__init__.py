"""Preparing text corpora for language-model training: filters, near duplicates, mixes and shards.

Functions that run inside Spark's Python workers travel with their code, so the
workers need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
