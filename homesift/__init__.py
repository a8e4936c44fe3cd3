"""homesift: find what drives a numeric outcome in large property-sales tables, on Spark.

The package is a set of composable DataFrame operators and the jobs built from them:

* ``sources``    reading the raw tables with declared schemas, CSV and JDBC I/O, saved extracts
* ``functions``  column expressions (recodes, casts, derived ratios, p-values)
* ``operators``  relational steps, cleaning, profiling, exact and approximate quantiles,
                 sampling, scaling and encoding, statistics, k-means, regression, summaries
* ``plans``      the jobs of the workflow, each a function of ``(spark, tables_dir)``
* ``streaming``  incremental versions of the sales ingest and the extract

Every pass over the data runs on Spark; only bounded aggregates (one row per column,
level, cluster or model) ever reach the Spark driver.
"""

__version__ = "0.1.0"
