"""Operators that turn raw text corpora into training data for language models.

Unless documented otherwise, every operator treats null text as empty, processes full texts of any
length, returns no rows for empty input, and overwrites any input column that has the same name as
one of its output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
