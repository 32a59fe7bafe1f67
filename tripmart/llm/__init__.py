"""Corpus preparation for language model training: filtering, deduplication, mixing and packing.

All operators follow these conventions unless documented otherwise:

- Words are delimited by ASCII whitespace. Null text is treated as an empty string.
- Text is never truncated, regardless of length.
- Extra input columns are passed through. An output column replaces any input column with the
  same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
