"""Road-traffic analytics on Apache Spark: ingestion, congestion, road graphs and forecasts."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
