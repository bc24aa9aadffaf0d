"""Operators that turn a raw text corpus into training data for language models.

All operators follow the same conventions. ``doc_id`` identifies a text, so rows with the same id are
expected to be duplicates. Row-wise operators preserve all input columns, overwriting any that share a
name with an output column. Operators that compare documents read only the columns they need, return
results keyed by id, and drop rows with a null id. Intermediate tables are written to ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only NumPy, pandas and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
