"""Batch jobs over the stored tables.  Each job takes the SparkSession and
the folder holding the tables and returns a DataFrame; jobs that write tables
also take their output locations."""
