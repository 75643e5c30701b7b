"""Operators that prepare a text corpus for training a language model.

Documents are rows with a `doc_id` and a `text`. Unless documented otherwise, an operator preserves all input rows
and columns and adds its own output columns, overwriting input columns with the same names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
