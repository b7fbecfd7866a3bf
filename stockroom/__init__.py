"""stockroom: a retail star-schema warehouse built on Apache Spark.

The package loads a retail chain's feeds (products, restock deliveries, customers,
shops, staff and the sales fact) into typed tables with generated keys, audits them
for missing values, duplicate keys and orphan rows, merges restock deliveries into
the catalogue, and reports on stock, customers, staff and sales.

Layout:

* ``sources``   -- table readers with declared schemas, and the warehouse sink.
* ``functions`` -- column expressions (money, calendar, text rules).
* ``operators`` -- reusable DataFrame operators (audits, dense keys, running
  totals, the restock fold, top-k, sketches).
* ``plans``     -- the reports and jobs, each a function of DataFrames plus a
  ``*_job(spark, tables_dir)`` entry point that reads the feeds.
* ``streaming`` -- Structured Streaming versions of the loads and reports.
"""

__version__ = "0.1.0"
