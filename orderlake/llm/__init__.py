"""Text corpus preparation for language model training: filtering, deduplication, mixing, encoding and packing.

Operators read only their documented columns. An added column replaces any input column of the same name.
Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
