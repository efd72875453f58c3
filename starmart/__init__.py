"""starmart: a Spark-native star-schema ETL and reporting library for a music app's activity log.

The library loads raw JSON activity logs and a song catalog into typed staging tables, builds a
``songplays`` fact with ``users``, ``songs``, ``artists`` and ``time`` dimensions, guards and
audits the results, and reports on them.  Every transform is a function from DataFrames to a
DataFrame built from Spark's own operators, so Catalyst plans and distributes the work.

Layout:

* ``sources``   readers for raw JSON log lines and song files, and for staged Parquet tables
* ``functions`` column expressions (epoch milliseconds, calendar parts, text parsing)
* ``operators`` DataFrame transforms: star builders, reports, checks, sessions, graph, sketches, models
* ``plans``     jobs of ``(spark, root)`` that read the staged tables and run an operator
* ``streaming`` Structured Streaming versions of the load, fact and windowed reports
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions run by Spark tasks (pandas UDFs, mapInPandas) are shipped with their code,
# so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
