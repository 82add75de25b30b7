"""ordermart: batch analytics for marketplace order data on Apache Spark.

The package turns nine raw marketplace tables (orders, item lines, payments,
reviews, customers, sellers, products, geolocation samples and category names)
into staged views, two fact tables, a suite of data checks and a set of
business reports.  Every step is a DataFrame function on Spark's public API:

* ``ordermart.sources``   – declared schemas, table readers, CSV landing files, sinks
* ``ordermart.functions`` – column expressions (dates, title case, money, distance, words)
* ``ordermart.operators`` – filters, joins, aggregates and data-quality checks
* ``ordermart.plans``     – staging models, facts, reports, ingest and refresh jobs
* ``ordermart.streaming`` – Structured Streaming versions of the ingest and counters
* ``ordermart.jobs``      – one ``(spark, folder) -> DataFrame`` entry point per job
"""

__version__ = "0.1.0"
