"""bazaar: Spark jobs that turn raw marketplace exports into reporting tables.

The package loads CSV exports of a multi-seller online shop (orders, order
lines, payments, reviews, buyers, catalogue, category labels, sellers and
postcode points) as all-text tables, types them in a staging layer, keeps an
incremental order fact, and builds reporting tables for customer revenue,
monthly category revenue, daily product performance and cohort retention,
plus dashboard analytics and data-quality reports.

Sub-packages:

* ``functions``  column expressions: lenient parsers, money, calendar buckets.
* ``sources``    the raw-table registry, Parquet and CSV readers, JDBC copy.
* ``operators``  DataFrame -> DataFrame steps: staging, facts, reports, checks.
* ``plans``      jobs over a folder of tables, stored-table handling, the batch.
* ``streaming``  Structured Streaming versions of the loaders and aggregates.
"""

__version__ = "0.1.0"
