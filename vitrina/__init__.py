"""Retail catalogue and fair-sales analytics on Spark.

The package is organised by layer:

* ``sources``   – reading the shop's tables with their declared types, the request log, JSON
  columns, and writing new table versions;
* ``functions`` – column expressions (slugs, SKUs, prices, text folding, e-mail keys);
* ``operators`` – reusable DataFrame operators (ranking, lookups, upserts, patches, orphan
  repair, hierarchy walks);
* ``plans``     – the shop's jobs: catalogue, reviews, attributes, fairs, users, migrations
  and data quality;
* ``streaming`` – the jobs that run continuously over arriving sales and requests.
"""

__all__ = ["schemas", "session"]
