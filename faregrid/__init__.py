"""faregrid: batch ELT and analytics for taxi-trip and ride data on Spark.

The library is a set of DataFrame functions. Each takes DataFrames (or a
folder of Parquet tables) and returns a DataFrame that Spark plans lazily:

* ``sources``    read tables, CSV text, landed API responses and file folders
* ``functions``  column expressions: calendar ranges, durations, names, sums
* ``operators``  reusable steps: dimension joins, latest-row dedup, checks,
                 merges, child tables, key batching, materialisation
* ``plans``      complete jobs: trip analytics, staging and reports, the
                 layered ELT run, ride and book API loads, CSV ingest,
                 warehouse layouts
* ``streaming``  the recurring file-arrival load on Structured Streaming
"""

__version__ = "0.1.0"
