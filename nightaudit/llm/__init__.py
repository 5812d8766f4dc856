"""Preparing text collections for language-model training.

Each module holds one operator: DataFrames in, DataFrames out, with its own parameters.
``queries`` applies them to the tables of a folder.  Task code travels to the executors by
value, so they need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
