"""Preparation of training text for language models, as Spark jobs.

Each module holds one operation on a table of documents; ``jobs`` applies them
to the tables of a data folder.  Python functions of this package travel to the
executors by value, so workers need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
