import sys

from pyspark import cloudpickle

# Pickle by value because the fake models in this package run inside Spark tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
