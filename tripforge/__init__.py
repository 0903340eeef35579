"""tripforge: clean, consolidate and guard keyed trip intervals on Spark.

The library turns raw bike-share trip exports into a constrained final trip
table: it validates and types export rows, picks one row per repeated
(user, start) key, merges each user's overlapping trips, and guards batch
and streaming appends with null, key, ordering and overlap rules.  Every
operator is a DataFrame transform; the few rules that are sequential run
as pandas folds over small, independently partitioned groups.
"""

import sys

from pyspark import cloudpickle

# Python code that runs inside tasks (the sequential folds) is shipped with
# the task by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
