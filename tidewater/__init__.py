"""tidewater: lakehouse pipelines written as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- readers for tables, landed files and message topics.
* ``functions`` -- column expressions: hashes, hex grid, geodesy, polygons, dates.
* ``operators`` -- reusable table operators: deduplication, SCD1/SCD2 merges,
  data-quality rules, schema drift, file layout rewrites.
* ``plans``     -- the pipelines themselves (orders, costs, network events,
  points of interest, topic CDC, landed-file CDC, invoices, campaigns).
* ``streaming`` -- Structured Streaming wrappers around the batch plans.
"""

__version__ = "0.1.0"
