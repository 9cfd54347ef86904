"""clickwise: rank the ads of each display from click logs, on Spark.

The package reads an ad-display click log (impressions, the display log, the
ad catalogue, document metadata and page views), scores ads by smoothed
click-through rate, by similar ads or by matrix factorisation, ranks the ads
of each display and measures the ranking with mean average precision at k.
Every operator is a DataFrame-to-DataFrame function built on Spark SQL and
``pyspark.ml``; the session and the data locations belong to the caller.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
