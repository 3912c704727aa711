"""quarry: analytics jobs on Spark DataFrames.

The package rebuilds a set of classic Spark jobs -- text counting, exact medians,
top-N reports, table ingestion with quarantine, TF-IDF text classification, word
embeddings, implicit-feedback recommendation with AUC evaluation, and principal
components of face images -- as declarative DataFrame / Spark SQL / pyspark.ml
plans that scale out with the cluster.

Layout:

* ``quarry.sources``   -- reading raw tables and files, writing tables and text.
* ``quarry.functions`` -- column expressions and SQL-callable user functions.
* ``quarry.operators`` -- reusable DataFrame-in, DataFrame-out operators.
* ``quarry.plans``     -- the jobs themselves, each ``job(spark, data_dir, ...)``.
* ``quarry.streaming`` -- Structured Streaming versions of the ingestion and
  running-total jobs.
* ``quarry.jobs``      -- the catalogue of job names; ``python -m quarry JOB DIR``
  runs one of them.
"""

__all__ = ["functions", "jobs", "operators", "plans", "sources", "streaming"]
