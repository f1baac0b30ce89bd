"""Operators that prepare text corpora and embeddings for training language models."""

import sys

from pyspark import cloudpickle

# Functions defined inside the operators are sent to executors with their code.  Functions of
# modules are sent by name, so the package must be installed there as well.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
