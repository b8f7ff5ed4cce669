"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column; some also read ``lang``, ``source`` or
``path``. Other columns are ignored or passed through unchanged regardless of name. Empty input yields empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task; executors only need the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
