"""Text preprocessing for LLM training: extraction, auditing, filtering, deduplication and data mixing.

Operators take DataFrames of documents with an integer `doc_id` column and a `text` column. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need NumPy, PyArrow and xxhash installed, but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
