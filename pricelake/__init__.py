"""A data lake for asset prices, built on PySpark.

Provider responses are ingested as Parquet (bronze), merged into one time series per asset (silver),
and published as a serving table with a moving average (gold). Dashboard metrics, feed
monitoring, market analytics and models are built on those layers, as batch or streaming jobs.
"""

__version__ = "0.1.0"
