"""Operators for preparing training corpora: sharding, cleaning, de-duplication, mixing, tokenizing and search.

Functions of this package that run in Spark's Python workers are sent there by value, so workers need
numpy, pyarrow and the named third-party modules, but no installation of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
