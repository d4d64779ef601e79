"""Find the product listings at risk of a low rating, and explain why from their reviews."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
