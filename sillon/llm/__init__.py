"""Text corpus preparation for language model training: filtering, deduplication, scanning and tokenisation.

Operators take documents with an integer ``doc_id`` and a string ``text``. Unless documented otherwise, they return one
row per input row, with all input columns plus their output columns, which overwrite input columns of the same name.
The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
