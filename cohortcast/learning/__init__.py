"""Statistical models of retention, churn and value that complement the blended cohort curves.

Spark aggregates subscribers into sufficient statistics. NumPy only processes batches, or groups whose size is bounded
by the number of calendar periods.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
