"""Operators that prepare a document corpus for language model training.

Each takes a DataFrame with a ``text`` column, and usually a ``doc_id``, and returns the same rows
with result columns added. An input column with the same name as a result column is overwritten;
all other columns pass through. See ``README.md`` in this package for the list of operators.
"""

import sys

from pyspark import cloudpickle

# Serialize the NumPy code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
