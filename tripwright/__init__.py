"""tripwright: public-transport trip analytics on Apache Spark.

Monthly raw trip files land per operator feed. This package parses their lines,
builds the enriched-trips, peak-hour and route-statistics tables per batch file,
runs the incremental, backlog, streaming and retention jobs over the landing
zone, profiles data quality, reports network analytics and generates synthetic
trip tables, all as DataFrame plans that Catalyst optimises.
"""

__version__ = "0.1.0"
