"""impressa: click-through analytics for ad-impression logs on Spark.

The package cleans raw impression logs, derives row features and per-user
engagement profiles, segments users with k-means, trains and compares tree,
forest and neural click models, evaluates logged predictions with exact
metrics, validates and scores scoring requests in batch and as streams.
Everything is expressed as DataFrame / MLlib / Structured Streaming work so
it runs unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
