"""LLM training data preparation: filtering, deduplication, scanning, formatting and packing.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
