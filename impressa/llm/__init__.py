"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over any DataFrame of
texts, and a thin report ``(spark, data_dir) -> DataFrame`` that applies it to
a whole table of a data folder. Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Tasks run functions of these modules; shipped by value, workers need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
