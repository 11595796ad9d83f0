"""Text preprocessing for language model training: filtering, deduplication, packing and storage.

Every operator takes `docs`, a DataFrame with `doc_id` (long) and `text` (string) columns. Null text
is treated as an empty string. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
