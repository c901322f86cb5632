"""Text corpus preparation for language model training. Nothing else in the library depends on this package."""

import sys

from pyspark import cloudpickle

# Serialize the helpers with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
