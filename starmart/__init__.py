"""starmart: a Spark-native warehouse for a multi-seller marketplace.

Raw CSV exports are loaded idempotently into raw tables, cleaned into staging
views, shaped into a star schema (customer, seller, product and date
dimensions around an order-item sales fact) and validated by a reusable
data-quality check library.  Every step is a DataFrame or Spark SQL plan, so
Catalyst prunes, pushes down and picks join strategies, and the same code runs
on a laptop or a large cluster.

Subpackages:

* ``sources``   -- raw schemas, CSV scanning and type inference, loading raw
  tables, publishing views and tables.
* ``functions`` -- column expressions shared by the models (wall-clock times,
  money rounding, calendar attributes, distances, city keys).
* ``operators`` -- reusable relational operators: data-quality checks,
  latest-row-per-key, global positions, connected components, key merges.
* ``plans``     -- the staging models, marts, reports, check suite, ML scoring
  and the daily refresh job.
* ``streaming`` -- Structured Streaming versions of ingest, fact building,
  daily counts, review upserts and item checks.
"""

__version__ = "0.1.0"
