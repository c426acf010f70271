"""cinelake: a Spark-native batch engine for a film-catalogue data lake.

The lake has three zones.  *Raw* holds what lands: pipe-delimited movie and
series credit lines in dated folders, and JSON envelope files of movie
documents fetched from a movie-details service.  *Trusted* holds cleaned,
typed Parquet tables.  *Processed* holds a small star schema (one fact, two
dimensions) and the wide table derived from it.

Every step is a lazy ``DataFrame -> DataFrame`` function or a reader/writer
built on the public PySpark API, so Catalyst plans the whole chain and the
work is partitioned across the cluster.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run on executors (pandas UDFs, mapInPandas
# bodies) are shipped with the task by value, so executors need no install
# of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
