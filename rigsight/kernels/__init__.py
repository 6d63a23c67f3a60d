"""NumPy kernels that run inside Spark tasks on bounded-size chunks of data."""

from pyspark import cloudpickle

import rigsight

# Pickle task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(rigsight)
