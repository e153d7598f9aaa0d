"""Bank-transaction analytics on Spark DataFrames.

The package stages raw transaction and customer exports, enriches and
aggregates them into marts, checks every layer with declarative data-quality
rules, derives dashboard report tables and runs further analyses, streaming
jobs and models on top. Every job is a composition of DataFrame operations so
the same code runs on a laptop or a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
