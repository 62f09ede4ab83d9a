"""Load mutual fund prices (NAVs) and market indices with Spark, and compare funds with their benchmarks."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
