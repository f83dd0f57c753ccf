"""Operators that prepare a text corpus for training language models.

Most take a DataFrame with the columns ``doc_id`` and ``text``; :mod:`tallymill.llm.documents` describes
how they all handle edge-case rows. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
