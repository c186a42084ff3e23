"""Operators that turn raw pages and documents into a training corpus for language models.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's helpers by value, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
