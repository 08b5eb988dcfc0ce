"""Operators that prepare text for training language models.

Each module defines one operator, which takes and returns DataFrames. :mod:`termbook.llm.queries`
applies them to a folder of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
