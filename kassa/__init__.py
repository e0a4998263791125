"""kassa: retail receipt analytics as Spark jobs.

The package turns two receipt sources -- JSON pages and fiscal records landed
from a receipt web API, and a labelled CSV export of checks and their lines --
into one numbered line-item table, profiles it, attaches product-name vectors
and fills missing product categories from density clusters of similar names.

Layout:

* ``sources``   -- readers and writers: landed logs, CSV exports, stage tables.
* ``functions`` -- column expressions shared by the jobs (JSON validity,
  timestamps, labels, vectors).
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- end-to-end jobs of ``(spark, tables_dir)`` over a folder of
  Parquet tables, one per report or stage.
* ``streaming`` -- Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (Pandas UDFs,
# grouped maps) are shipped by value, so executors need not have the package
# installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
