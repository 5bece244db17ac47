"""Operators that turn raw text into training data for language models.

Nothing else in the library imports this subpackage. Its README describes the operators, and
``crossdock.llm.queries`` applies each of them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
