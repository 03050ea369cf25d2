"""Operators that prepare large text corpora for training language models.

Their task functions are sent to the executors by value, so the package needs to be
installed only where the job is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
