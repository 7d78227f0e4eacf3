"""Operators that prepare text and embedding corpora for training language models."""

import sys

from pyspark import cloudpickle

# Workers receive the operators' code by value, so they need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
