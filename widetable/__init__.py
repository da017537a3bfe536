"""Spark-native profiling, cleaning, star-joining, summarising and modelling of wide tables.

The library works on DataFrames end to end: sources read Parquet and tab-separated text with
declared schemas, operators express each step with built-in Spark SQL functions or MLlib, and
``widetable.plans`` composes them into the named jobs of the TV-audience panel (household
segmentation and the live-minutes regression).
"""

__version__ = "0.1.0"
