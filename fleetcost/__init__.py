"""Fleet maintenance cost analytics on Spark.

The package turns bus work-order exports and monthly cost sheets into prepared
tables, per-subsystem features, trained cost models and cost forecasts. Every
step is a DataFrame job: sources read tables with declared schemas, operators
map DataFrames to DataFrames, plans wire operators into the jobs a data team
runs, and streaming keeps current tables up to date as exports arrive.
"""

# Version of the layout of stream checkpoints, change logs and training runs.
# Stream and run folders include it, so a changed plan never resumes state
# written by an incompatible one.
STORAGE_LAYOUT = 4

__all__ = ["STORAGE_LAYOUT", "session"]
