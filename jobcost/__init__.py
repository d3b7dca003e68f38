"""jobcost: estimate what a compute cluster's finished jobs would cost in the cloud, on Spark.

The package turns batch-scheduler accounting logs into a typed job table, builds an instance
catalog from price documents and spot-price history (or reads an uploaded rate card), matches
each finished job to the cheapest instance that fits it and prices it. Everything is expressed
with DataFrame operations so Catalyst plans it and the work spreads over the cluster.

Layout:

* ``sources``   readers and writers for logs, price data, catalogs, job and estimate tables
* ``functions`` column expressions: parsing of log fields, prices and instance names
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     end-to-end jobs and reports, each runnable from a folder of input tables
* ``streaming`` incremental versions built on Structured Streaming
"""

__version__ = "0.1.0"
