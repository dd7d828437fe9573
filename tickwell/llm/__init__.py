"""Operators for preparing language-model training data at scale.

Executors may not have this package installed, so its functions travel to them
by value.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
