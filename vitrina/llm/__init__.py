"""Operators that prepare text corpora for training language models.

Every operator reads whole tables of documents (``doc_id``, ``text`` and any other columns),
runs its heavy work in Spark tasks and returns a DataFrame. NULL texts count as empty; extra
columns are ignored or passed through unchanged.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, which need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
