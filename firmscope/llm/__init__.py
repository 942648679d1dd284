"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, an operator reads only `doc_id` (an integer) and `text` and returns its
own output columns, so other input columns may have any name. Rows with the same `doc_id` and `text`
are treated as one document, and each gets an identical result row. A null `doc_id` sorts first.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
