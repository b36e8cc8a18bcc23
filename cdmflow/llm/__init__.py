"""Operators that prepare web-scale text for training language models."""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with the job, which then don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
