"""Operators that prepare a text corpus for training language models.

A document table has an integer ``doc_id`` and a ``text`` column. All operators handle edge cases the same way:

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. There is no text length limit.
- Rows are deduplicated by id, keeping the row with the longest text.
- Rows with a null id cannot be referenced in a result, so they are dropped with a warning.
- Extra columns may have any name. Operators that return documents pass them through; the others ignore them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy code by value so it ships with each task and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
