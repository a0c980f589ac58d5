"""Operators that turn raw documents, pages and vectors into language-model training data.

Each module holds one operator: a function on DataFrames with its own general
interface, and beside it the job that applies it to a whole table.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their tasks, so a
# cluster need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
