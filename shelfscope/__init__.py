"""shelfscope: product-catalog analytics on Spark.

Cleans scraped product listings, loads messy CSV exports leniently, reports on
ratings, prices, demand and title words, merges product change feeds, and
trains and evaluates bestseller classifiers. Every job is a DataFrame / Spark
SQL / MLlib plan, so it runs unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
__all__ = ["functions", "sources", "operators", "plans", "streaming"]
