"""Operators that turn raw documents and web pages into training data for language models.

The operators take DataFrames with the columns ``doc_id`` and ``text``; :mod:`orderloom.llm.jobs` applies each
of them to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task; executors need only numpy, pandas, pyarrow and regex.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
