"""Access analytics on Spark.

Answers "what can this identity reach, and how?" from daily snapshots of
permission metadata: raw landings are flattened into typed per-day tables,
group membership is expanded transitively, every access route across
workspace roles, item grants and data-access roles is resolved, and a star
schema of facts, dimensions and measures is served to filterable reports.
"""

__version__ = "0.1.0"
