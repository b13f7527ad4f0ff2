"""Text corpus preparation for language model training: filtering, deduplication, tokenization and sharding.

Nothing else in the library imports this package. `queries` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
