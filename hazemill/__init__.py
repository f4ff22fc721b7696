"""Air-pollution ingestion, warehousing and analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few functions run in Python workers are serialized with their task.
# Executors then need NumPy, pandas and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
