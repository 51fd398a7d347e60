"""Operators that turn a raw corpus into training data for language models."""

from pyspark import cloudpickle

import driftload

# Serialize the library's code with each task, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(driftload)
