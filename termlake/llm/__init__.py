"""Prepare a document corpus for language model training.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Additional columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's array code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
