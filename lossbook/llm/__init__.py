"""Operators that prepare a text corpus for language model training. See README.md in this directory.

All operators handle edge cases the same way:

* Rows with a null id are dropped.
* Rows are deduplicated by id. If duplicates differ, the row whose JSON serialization sorts last is kept.
* Null text is treated as an empty string, and text is never truncated.
* An empty input produces an empty result with the usual schema.
* An input column with the same name as an output column is overwritten. Other extra columns have no effect.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
