"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that add columns
overwrite input columns of the same name and preserve all others. Empty input produces an empty
result with the usual schema. Each operator's docstring describes how it handles nulls, empty
strings and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
