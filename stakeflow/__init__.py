"""Ownership-weighted oil and gas reporting on Spark.

Facts (investment, reserves, production) are split among the stake holders of
their block, or given wholly to the state company when the block has no valid
stake; around that the package reads spreadsheets, cleans text, loads and
checks tables, keeps marts current from streams and computes report figures.
"""

__version__ = "0.1.0"
