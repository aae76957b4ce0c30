"""Text corpus preparation for language model training. Nothing else in the library depends on it.

Each module implements one DataFrame operator. `jobs` applies them to a directory of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
