"""Training-data operators: search, deduplication, filtering, token counts, mixing and packing.

Every operator takes DataFrames and column names and returns a DataFrame.
``queries`` applies them to the standard tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Kernels of this package run in Python workers; ship them by value so that
# executors need pyspark, pyarrow, NumPy and tokenizers, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
