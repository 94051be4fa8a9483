"""Operators that turn a raw text corpus into training data for language models.

They read only ``doc_id`` (an integer) and ``text``, by name, so other columns can have any name.
Null text is treated as empty. IDs may be null or duplicated: every input row is a document.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, Arrow and xxhash but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
