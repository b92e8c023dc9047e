"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents. Annotation operators preserve all rows and columns, except that an output
column overwrites an input column of the same name. The package is pickled by value, so executors do not need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
