"""chainscope: on-chain finance analytics as composable Spark DataFrame jobs.

The package is organised by role:

* ``sources``   – readers that turn landed tables and payloads into typed DataFrames,
                  plus the sinks that write results back.
* ``functions`` – column-level helpers shared by many operators (date buckets,
                  text parsing, exact distributed ranking, top-N folding).
* ``operators`` – pure ``DataFrame -> DataFrame`` building blocks: rollups, period
                  changes, token resolution, flow graphs, ledgers, inequality measures.
* ``plans``     – named end-to-end jobs of ``(spark, data_dir, **params)`` that read
                  the tables in a folder and compose operators.
* ``streaming`` – the incremental document load as a Structured Streaming job.
"""

__version__ = "0.1.0"
