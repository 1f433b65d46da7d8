"""balancete: a Spark ETL and reporting library for quarterly health-plan ledgers.

Layers:

* ``functions`` - column expressions (keys, money, periods, tax ids, URLs)
* ``sources``   - input tables, HTML links, ZIP archives and delimited files
* ``operators`` - DataFrame -> DataFrame steps (cleaning, registry, listings, reports)
* ``plans``     - composed pipelines and runnable jobs of (spark, root)
* ``streaming`` - Structured Streaming and restartable incremental ingestion
"""

__version__ = "0.1.0"
