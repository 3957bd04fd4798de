"""Jobs: operators bound to the project's tables.

Every job takes a ``SparkSession`` and the folder that holds the tables
(``<name>.parquet`` each) and returns a DataFrame. Jobs that write use a fresh
folder below the shared work root (``spark.checkpoint.dir``).
"""
