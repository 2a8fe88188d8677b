"""Whole jobs. Each takes a session and the folder holding the input tables (one
``<name>.parquet`` per table), runs its work on Spark and returns the result DataFrame.
Jobs that store tables write them under a fresh folder in the shared storage root."""
