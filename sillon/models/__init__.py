"""Models for yield prediction, plot segmentation, price forecasting and cycle anomaly detection."""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so their NumPy code ships with each task and executors do not need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED = 42
