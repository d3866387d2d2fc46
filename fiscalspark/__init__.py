"""Budget-execution analytics on Spark.

Loads delimited spending deliveries into a text Bronze layer, types and upserts
them into Silver (agency and month), rolls Silver up into Gold (ministry and
month), and publishes rankings, execution grades, carryover risk, alerts and
data-quality results.  Every job is a DataFrame plan built from Spark built-in
expressions; Python only assembles the plans.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
