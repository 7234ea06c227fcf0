"""Daily river discharge forecasting on Spark, from raw feeds to scored forecasts."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few NumPy helpers that run inside tasks are shipped with the job and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
