"""manchete: a Spark-native lake of stock-news headlines.

Headlines about listed companies are searched once a day per watched ticker,
landed raw, combined, cleaned, dated and checked against data-quality rules.
Every step is a DataFrame transformation or a Spark job, so the same code runs
on a laptop and on a cluster.
"""

__all__ = ["schemas", "session"]
