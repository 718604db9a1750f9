"""duka: retail sales ETL and analytics on Apache Spark.

The package lists and reads landed sales CSV lines, keeps the first line per
transaction id, validates and cleans the survivors, loads new sales into a typed
warehouse table without ever changing stored rows, and reports revenue by month,
county, category, payment method, shop, band and customer.  Every step is a
DataFrame-to-DataFrame function built from Spark's own operators, so the same code
runs on a laptop and on a cluster.

Layout:
    schema       column names, types, lengths and missing-value tokens
    functions/   column expressions (money rounding, calendar parts, bands, ...)
    sources/     the landing zone (listing, lines, CSV) and the warehouse table
    operators/   reusable relational building blocks (dedup, ranks, components, ...)
    plans/       the named reports, audits and jobs
    streaming/   Structured Streaming variants of ingest and monitoring
"""

__version__ = "0.1.0"
