"""Built-in reports. Each is a function that takes a SparkSession and the folder containing the input tables.

Reports that write data use a new folder under `spark.checkpoint.dir`. For persistent outputs or other dates, use the
jobs in `cohortcast.plans` and `cohortcast.streaming`. The `*_sql` modules provide unoptimized reference
implementations in DuckDB SQL, which the tests compare against the Spark results.
"""
