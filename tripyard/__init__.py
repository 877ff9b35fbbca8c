"""tripyard: a Spark-native lakehouse for monthly taxi trip records.

Raw monthly trip files of several fleets are landed once, standardised into
trusted Parquet tables partitioned by pickup year and month, checked against
registered table contracts and summarised into versioned refined reports.
Every job is a DataFrame plan; Catalyst and adaptive execution choose the
physical strategy.
"""

from tripyard.fleets import FLEETS, GREEN, YELLOW, Fleet

__all__ = ["FLEETS", "GREEN", "YELLOW", "Fleet"]
