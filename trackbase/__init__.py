"""trackbase: turn nested playlist deliveries into normalised relational tables on Spark.

The library reads JSON slices, ZIP archive members or an already crawled
record table, flattens every playlist into one row per entry (the *clean*
table), derives deduplicated artists, tracks, playlists and playlist-track
edges, checks not-null, primary-key and foreign-key constraints on Spark
before anything is written, and loads Parquet, catalog tables or a JDBC
database.  Around that core sit profiling reports, version handling,
similarity and graph analytics and Structured Streaming jobs over the same
records.

Layout:

- ``sources``    readers for record tables, JSON slices, archives and catalog tables
- ``functions``  column expressions shared by many jobs (entry fields, version order,
                 text normal forms, archive path checks)
- ``operators``  DataFrame -> DataFrame building blocks
- ``plans``      whole jobs: read, transform, check, write, report
- ``streaming``  Structured Streaming jobs over landing folders
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Ship this package's code with the functions Spark sends to Python workers,
# so executors need no separate installation of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
