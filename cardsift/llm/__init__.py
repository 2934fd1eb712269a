"""Preprocessing of text corpora and embeddings for language model training.

Operators take either *documents*, with an integer ``doc_id`` and a ``text`` column, or *vectors*, with an integer
``vec_id`` and an ``embedding`` column. Unless documented otherwise:

- Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Documents are not chunked, so task memory
  scales with the longest document.
- Duplicate rows are counted individually, and empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Operators that pass input columns through preserve all of them, regardless
  of name, except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
