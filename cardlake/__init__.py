"""Card-transaction cleaning and fraud analytics on Apache Spark.

The package turns three raw inputs -- a card transaction feed, a merchant
category code list and a fraud label list -- into a clean, deduplicated and
enriched transaction table, and computes fraud and data-quality reports
from it.  Every step is a function from DataFrame to DataFrame built from
Spark built-in expressions, so Catalyst plans the whole chain and the same
code runs on a laptop or a cluster.

Subpackages:

* ``functions``  -- column expressions: null tokens, Unicode strip, amount,
  key and timestamp parsing.
* ``sources``    -- reading and validating the inputs, writing tables.
* ``operators``  -- cleaning, enrichment, reports, audits, approximate
  reports and the fraud model.
* ``plans``      -- end-to-end jobs: the batch queries over a folder of
  input tables, incremental upserts and restartable runs.
* ``streaming``  -- the same cleaning and reports as Structured Streaming
  queries.
"""

__version__ = "0.1.0"
