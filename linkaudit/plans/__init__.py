"""Job entry points. Each takes a SparkSession and its inputs, and returns a DataFrame.

Jobs that write results also take an `output` folder. If it is omitted, they write to a new folder
under `spark.checkpoint.dir`. This is useful for test runs, but reuses nothing from earlier runs.
"""
