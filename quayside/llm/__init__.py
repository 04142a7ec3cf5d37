"""Operators that turn a table of documents into training data for language models.

Each operator reads only its specified columns, usually ``doc_id`` and ``text``. Other columns have
no effect, regardless of their names. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

from quayside import errors

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
