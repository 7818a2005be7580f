"""tillstar: retail point-of-sale analytics on Spark.

The package turns till baskets into priced receipts, checks keys and business
rules, applies bulk corrections, loads a star-schema warehouse and answers
store, payment, promotion, product and cashier reports.  Every operator is a
function from DataFrames to DataFrames built from Spark's own expressions, so
Catalyst plans the work and it runs unchanged from a laptop to a cluster.

Subpackages:

* ``sources``   -- declared schemas, table loading, writing and copying.
* ``functions`` -- column expressions: money, calendar, text and keys.
* ``operators`` -- basket ingestion, data-quality checks, corrections,
  warehouse dimensions and facts, reports and analytics.
* ``plans``     -- multi-stage jobs that write tables (warehouse refresh,
  nightly close, incremental load, table maintenance).
* ``streaming`` -- Structured Streaming versions of ingestion and reports.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
