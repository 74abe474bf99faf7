"""Preparing text corpora for language-model training, as Spark jobs over tables of documents.

Each module holds one operator with a general interface; ``jobs`` holds the
ready-made queries over a folder of tables.  Task-side functions are shipped
by value, so executors need not have the package installed.

Operators add columns to the table they are given.  An input column that has
the name of an added one is replaced, as with ``withColumn``; every other
column passes through untouched.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
