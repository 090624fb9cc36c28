"""Storage accounting on Spark.

The package reconciles a logical data catalog (datasets, blocks and files, kept
in several catalog instances) with daily snapshots of where block replicas are
stored, and answers how much data each campaign, data tier and site holds, how
heavily it is replicated and how much of it sits on disk.

Layout:

* ``stowage.sources``   -- declared schemas, table readers and CSV sinks.
* ``stowage.functions`` -- column expressions: name segments, site kinds,
  dates, units and exact rounding.
* ``stowage.operators`` -- DataFrame -> DataFrame transformations.
* ``stowage.plans``     -- end-to-end jobs, report tables and named queries.
* ``stowage.streaming`` -- the incremental daily replica export.
"""

__version__ = "0.1.0"
