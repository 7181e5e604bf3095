"""sparkwright: batch statistics, ranking queries, text features and linear models on Spark.

The package is organised by what a job needs:

* ``sources``   - reading Parquet tables and delimited text, writing line files;
* ``functions`` - column expressions (number parsing, tag splitting, dot products);
* ``operators`` - DataFrame-to-DataFrame building blocks and ``pyspark.ml`` stages;
* ``plans``     - complete jobs over a folder of tables, one function per job;
* ``streaming`` - the running versions of the statistics jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
