"""Customer and content analytics as Spark jobs.

Python functions of this package travel to the executors by value, so workers need
numpy, pandas and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
