"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package.

All operators treat null text as an empty string and replace invalid UTF-8 bytes with U+FFFD.
Operators that add columns overwrite any input column with the same name as an output column and
preserve all others, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
