"""routelens: HTTP gateway access-log analytics on Spark.

The library turns gateway access logs into time-bucketed metrics tables and
the reports built around them (latency percentiles, client and route
breakdowns, data-quality checks, run-history audits, streaming upkeep). Every
job is a Spark DataFrame plan: reads are typed and pruned, work is shuffled on
its grouping keys, and results are returned as DataFrames or written to
catalog tables.
"""

__version__ = "0.1.0"
