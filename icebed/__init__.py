"""Spark-native toolkit for learning bed elevation under ice sheets from surface data.

The package turns raw observation tables, text exports and gridded arrays into
clean training tables, samples and splits them repeatably, fits boosted
regression trees with Spark MLlib and reports accuracy and residual
diagnostics as DataFrames.  Every step is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.
"""

__all__ = ["columns"]
