"""Predefined queries and jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

A plan loads the inputs, filters to the relevant trips and applies the operators. Plans that write
output accept an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Rerunning a job on the same directory is safe and resumes an interrupted run.

Years and thresholds mentioned in the docstrings are the `AuditConfig` defaults.
"""
