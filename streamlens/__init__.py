"""streamlens: event and text stream analytics as PySpark DataFrame jobs.

The package is organised by layer:

* ``functions``  -- column expressions (tokenizers, time buckets, records).
* ``sources``    -- readers for landed tables, files, JSON feeds and topics.
* ``operators``  -- DataFrame -> DataFrame building blocks (filters, windows,
  joins, rankings, ordered scans, metrics, user-code adapters).
* ``streaming``  -- Structured Streaming forms: sinks, idempotent snapshot
  commits and keyed state.
* ``plans``      -- the named jobs, each a function ``(spark, tables_dir)``
  returning a DataFrame.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so tasks run
# even where the package is installed on the driver only.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
