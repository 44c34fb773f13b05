"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, null text is treated as empty, text is never truncated, duplicate rows get identical
results, and empty input produces empty output. Other columns are ignored, or overwritten if they
share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
