"""roadpulse: analytics over road-camera passages on Spark.

One record means "this vehicle passed this camera".  The package lands a
live feed of passage lines, compacts it into a minute-partitioned fact
table, ranks the busiest roads of each area, tracks each road's speed over
sliding windows, matches passages against a changing watchlist, and cleans
and labels the records.  Everything is expressed with DataFrames, Spark SQL
functions and Structured Streaming so Catalyst plans the work.

Subpackages:

* ``functions`` -- column expressions (time parsing and labels, strict
  integers, packed key=value strings, delimited lists, array statistics).
* ``sources``   -- readers for the feed, the fact table, staging and JDBC.
* ``sinks``     -- compaction, partition registration, keyed and versioned
  tables, JDBC appends.
* ``operators`` -- DataFrame-to-DataFrame analytics.
* ``streaming`` -- Structured Streaming jobs.
* ``plans``     -- end-to-end jobs over a folder of tables.
"""

__all__ = ["schema", "session"]
