"""stocklens: analyses of daily stock prices and company listings on Spark.

The package turns a daily price feed and a listing table (typed Parquet or
delivered CSV files) into rankings of tickers, yearly trends per sector and
groups of companies that moved together, as DataFrame plans that Spark
optimizes and runs across a cluster.
"""

__version__ = "0.1.0"
