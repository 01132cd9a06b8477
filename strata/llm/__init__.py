"""Preparing text corpora for model training: scans, filters, deduplication, extraction and mixing.

Every operator takes a DataFrame and the names of its columns, reads only those columns (so extra
columns never clash) and runs as Spark jobs over all rows. ``queries`` applies them to a folder of
Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so no worker needs a copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
