"""Preparing text corpora for language-model training: filters, de-duplication, scans and mixing.

Every operator takes DataFrames and returns DataFrames.  Functions that run
inside tasks are shipped by value, so executors need NumPy, PyArrow and (for
the license scan) ``regex``, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
