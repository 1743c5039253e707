"""Jobs over the project's tables.

Each job takes a Spark session and the folder holding the tables (one Parquet
file or folder per table, e.g. ``campaign_topic.parquet``), plus its own
parameters, and returns a DataFrame. Jobs with side effects (sinks, streams)
say so in their docstrings.
"""
