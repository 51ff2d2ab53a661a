"""lendlens: lending-market and disclosure analytics on Spark.

The package turns crawled lending listings, investor bids, interbank quotes,
fetched pages and decoded announcements into clean tables, rate indices,
time-series statistics and mined facts.  Every job is a DataFrame plan that
Spark partitions and shuffles; Python only runs inside tasks where a built-in
expression cannot state the work (HTML parsing, per-series model fits).

Layout:

* ``functions``  - Column expressions (parsing, text, buckets).
* ``operators``  - reusable DataFrame operators (current rows, windows,
  positions, intervals, statistics, HTML extraction, model fitting).
* ``sources``    - readers and writers (tables, pages, workbooks, CSV).
* ``plans``      - the named jobs over the project's tables.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""
