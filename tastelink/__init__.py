"""Item similarity, rating prediction and recommendation on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the numpy helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
