"""DataFrame-to-DataFrame building blocks and ``pyspark.ml`` stages used by the jobs in ``plans``."""
