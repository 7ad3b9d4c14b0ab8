"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; :mod:`.jobs` holds
the ready-made jobs over a folder of tables.  Nothing outside this
subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so the package need
# not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
