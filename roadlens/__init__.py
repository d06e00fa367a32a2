"""roadlens: road-traffic analytics on Apache Spark.

Vehicle transponders report their position every 30 seconds. roadlens turns
those reports, delivered as typed tables or as raw comma-separated text, into
enforcement results:

* speed fines: every report above the speed limit;
* accident alerts: a vehicle stopped at one position for four reports that
  span exactly 90 seconds;
* average-speed fines: a complete pass of a controlled stretch of highway
  driven faster than its average-speed limit.

Every detector is a ``DataFrame -> DataFrame`` transform with its thresholds as
keyword arguments, so it runs unchanged on batch tables and on Structured
Streaming. ``roadlens.plans`` holds ready jobs that read the tables from a
folder; ``roadlens.streaming`` holds the continuous versions.
"""

__version__ = "0.1.0"
