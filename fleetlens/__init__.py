"""fleetlens: operational analytics for a fleet of database servers, on Spark.

Every job reads exported telemetry (catalog captures, history tables and
polled samples) for all servers at once and returns a DataFrame.  Operators
are plain functions of DataFrames; ``*_job`` functions bind them to the
tables under one storage root.
"""

__all__ = ["session", "sources", "functions", "plans", "operators", "streaming"]
