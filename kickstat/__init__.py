"""kickstat: football match analytics and goal prediction on Apache Spark.

The library turns a crawl of a football statistics site into stored tables,
builds look-back features for every team match, and tunes, fits and scores
random-forest and exact k-nearest-neighbour goal classifiers. Every job is a
DataFrame plan; nothing is collected to the driver beyond bounded summaries.

Layout:

* ``sources``    reading the stored tables and writing the sinks
* ``functions``  column expressions shared by the jobs (text rules, hashing)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      the named jobs, each taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the crawl jobs
"""

__version__ = "0.1.0"
