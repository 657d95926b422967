"""Clean, link, store and analyse film ratings from three platforms with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize this package's code with each task so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
