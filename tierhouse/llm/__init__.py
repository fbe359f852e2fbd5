"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator reads only `doc_id` and `text`, so other input columns cannot collide with
the columns it adds. Null text is treated as an empty string, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that tasks include the code they need and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
