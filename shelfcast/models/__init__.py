"""Forecasting models, fitted per series or pooled across all series."""

import sys

from pyspark import cloudpickle

# Pickle these models' Python helpers by value so they are serialized with each task. Executors then
# need only NumPy, pandas and Arrow, and don't need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
