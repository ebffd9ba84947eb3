"""Predefined queries. Each takes a Spark session and a `Dataset` directory, and returns a DataFrame.

They connect the library's jobs and reports to the dataset's tables, which are never modified. Job output goes to a new
directory under `spark.checkpoint.dir`. To choose the output paths, call the job directly or use the command line.
"""
