"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

Operators take and return DataFrames; ``jobs`` runs each one on a directory of tables. Operators select only the
columns they need, so extra input columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
