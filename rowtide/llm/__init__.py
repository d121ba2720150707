"""Operators that prepare training data for language models.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Unless documented
otherwise, null text is treated as empty, each row is a separate document even if it is a duplicate
or has a null id, and empty input produces empty output. Other columns pass through, except that an
output column replaces an input column of the same name.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
