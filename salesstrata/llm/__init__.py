"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over a table of documents, pages or vectors;
``jobs`` has ready-to-run queries over a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so that the cluster's
# machines need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
