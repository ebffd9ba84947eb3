"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Other columns may have any name: operators that
report on documents ignore them, and operators that return documents pass them through. All operators treat null text
as empty and split words on ASCII whitespace. Rows are identified by the composite key (`doc_id`, `text_hash`), which
works even when ids are null or duplicated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
