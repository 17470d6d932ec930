"""Text corpus preparation for language model training.

Each module provides one DataFrame operator, and ``jobs`` applies them to a data directory. Nothing
else in the library depends on this package.

Documents are rows with a long ``doc_id`` and a ``text``. Either may be null or duplicated. Operators
that return their input rows preserve all other columns, and overwrite any input column that has
the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
