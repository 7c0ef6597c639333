"""Text preprocessing for language model training: extract, filter, deduplicate, redact and pack.

Operators take and return DataFrames; ``queries`` applies each to a directory of tables. Unless
documented otherwise, null text is treated as empty, texts are not truncated, duplicate rows are
each handled as a single row would be, and empty input gives empty output. Operators that annotate
rows overwrite input columns with the same names as their output columns. Operators that filter or
rewrite rows return exactly the input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
