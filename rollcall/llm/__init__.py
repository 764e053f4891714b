"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator takes ``documents`` with an integer ``doc_id`` and a
``text`` column, processes each text in full, and treats null text as an empty string. Output
columns overwrite input columns of the same name; other columns are never read.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
