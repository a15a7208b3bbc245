"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with a `text` column and, where an operator requires them, `doc_id` and `source`. All
operators treat null text as empty, process texts without truncation and accept an empty corpus. Operators
that add columns preserve the existing ones, but overwrite any column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
