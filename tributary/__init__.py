"""tributary: retail data-platform jobs expressed as Spark DataFrame plans.

The package turns landed retail data (dirty warehouse bronze, shop sources,
weather readings, broker dumps, an account ledger, documents) into checked
analytical results.  Every job is a lazy DataFrame plan; Catalyst chooses the
physical strategy and nothing collects table data to the Spark driver.

Layout:

* ``functions``  - Column builders (parsing, hashing, normalising, JSON).
* ``operators``  - reusable DataFrame -> DataFrame operators (global ranking,
  statistics, ledgers, warehouse merges, quality checks, text and vectors).
* ``sources``    - readers and writers (files, JDBC, partitioned layouts).
* ``plans``      - the named jobs, each taking a SparkSession and the folder
  holding the input tables.
* ``streaming``  - Structured Streaming jobs over broker records and files.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
