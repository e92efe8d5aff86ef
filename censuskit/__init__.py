"""censuskit: Spark-native analytics over decennial redistricting counts.

The package turns raw census deliveries (zipped fixed-width text for 2000,
fixed-width and pipe-delimited lines for 2010 and 2020) into one typed panel
of states, counties, places and congressional districts, and answers growth,
age, race, diversity and forecast questions over it.

Layout:

* ``functions``  column expressions (codes, exact ratios, race measures)
* ``sources``    readers and writers (archives, raw lines, layouts, sinks)
* ``operators``  reusable DataFrame -> DataFrame building blocks
* ``plans``      ingestion, the clean panel, reports, models and the
                 ``(spark, root)`` jobs that run them on a folder of tables
* ``streaming``  continuous landing of raw lines
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
