"""Spark jobs for a review-site recommender, from raw JSON Lines to ranked recommendations."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
