"""Ready-to-run queries and jobs. Each takes a SparkSession and the input directory, and returns a DataFrame.

Plans that write output also take an `output_dir`. If it is omitted, they write to a temporary directory
under `spark.checkpoint.dir`, which is cleaned up when the application ends.
"""
