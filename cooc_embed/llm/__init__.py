"""Preparation of text for language-model training.

Each module holds one operation on a table of documents, vectors or
conversations; ``queries`` applies them to the tables of a data folder.  The
per-task kernels travel to the Python workers by value, so executors need
numpy, pandas and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
