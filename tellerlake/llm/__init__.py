"""Text corpus preparation for LLM training: scanning, filtering, deduplication, mixing and tokenization.

Operators read only the columns they require (`doc_id`, `text`, `source`, ...), so extra input columns never collide
with intermediate ones. Operators that return documents preserve all input columns and their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
