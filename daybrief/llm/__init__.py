"""Corpus preprocessing for language model training: filtering, deduplication, scoring and tokenization.

Operators read only ``doc_id`` and ``text`` from the input DataFrame (``page_id``, ``url`` and ``html`` for pages), so
additional columns may have any name. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with the tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
