"""Season-partitioned football statistics on Spark.

The package turns raw stat-line, schedule and roster feeds into per-player and
per-team tables, and exports them as one CSV per season with a manifest of what
was written. Every job is a lazy DataFrame plan; Spark scans, shuffles and
writes, and Python only assembles the plan.
"""

__all__ = ["jobs", "session"]
