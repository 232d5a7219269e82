"""Operators that turn a raw text corpus into training data for language models. See README.md in this folder."""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
