"""Text corpus preprocessing for language model training.

Operators take and return DataFrames; :mod:`stockyard.llm.queries` applies each to a directory of
Parquet tables. An operator reads only the columns listed in its docstring, so other columns may
have any name. Text offsets are zero-based and measured in code points, and span ends are exclusive.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
