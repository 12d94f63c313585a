"""Text corpus preparation for language-model training: archives, extraction, filtering, deduplication, mixing, sharding.

Spark handles all partitioning and shuffling. NumPy code only processes one bounded batch at a time.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
