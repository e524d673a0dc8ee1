"""Text corpus preparation for language-model training: filtering, deduplication, scrubbing, mixing and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, text is never truncated, and an empty input produces an empty result;
- operators that add columns preserve the input columns, overwriting only those with the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
