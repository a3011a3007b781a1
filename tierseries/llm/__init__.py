"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, every operator handles edge cases the same way:

- It returns one row per input row, preserving duplicates and rows with a null ID.
- Null text is treated as an empty string, and text is never truncated. Task memory depends on a
  fixed batch size or the longest single text, never on the table size.
- Empty input produces an empty result with the usual schema.
- Other columns pass through, unless an output column of the same name overwrites them.

Task code is pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
