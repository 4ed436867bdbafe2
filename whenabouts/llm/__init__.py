"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise,
an operator returns every input row once with all its columns, and any column it adds overwrites an
input column of the same name. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so it ships with each job and executors need only NumPy, PyArrow and tokenizers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
