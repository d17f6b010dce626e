"""Road-speed stream analytics and congestion classification on Apache Spark.

Monitors along a road send one JSON message per passing vehicle.  This package
turns that feed into typed readings, sliding-window totals, a per-minute speed
table, lagged neighbour feature vectors and one next-minute speed-class model
per target monitor, using DataFrames, Structured Streaming and Spark SQL
functions throughout.

Layout:

* ``sources``   -- declared-schema table and stream readers, sinks, stores
* ``functions`` -- column expressions (JSON decoding, speed classes, formats)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``streaming`` -- Structured Streaming jobs over the message feed
* ``plans``     -- complete jobs that read a folder of tables and return results
"""

__version__ = "0.1.0"
