"""scalework: batch analytics and machine learning on large tables with Spark.

Every operator takes and returns DataFrames and is built from Spark SQL
expressions, joins, aggregates and windows, so Catalyst plans it and the
work is spread over the cluster. Only model-sized results (a handful of
weights, counts or thresholds) ever reach the driver.

Packages:

- ``functions``: Column expressions (tokenizers, safe maths, map parsing).
- ``sources``: readers and writers for the supported file formats.
- ``operators``: table operators grouped by workload (profiling, ranking,
  text, Naive Bayes, similarity, regression, graphs, features, trees,
  metrics).
- ``plans``: end-to-end jobs over a folder of input tables, one function
  per job, each taking ``(spark, root)``.
- ``streaming``: incremental ingestion with Structured Streaming.
"""

__version__ = "0.1.0"
