"""creditlens: audits and analyses of public lending records and economic indicators on Spark.

Subpackages:

* ``sources``   table readers and landing sinks
* ``functions`` column expressions (keys, strict JSON, CSV headers, typing)
* ``operators`` reusable distributed operators (connected components, as-of lookup)
* ``plans``     the audits, staging tables, marts and models, as DataFrame functions
* ``streaming`` incremental ingestion with Structured Streaming
* ``jobs``      runnable jobs: ``job(spark, root) -> DataFrame`` over a landing zone
"""
