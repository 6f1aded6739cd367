"""Flight punctuality analytics on Spark.

Reads flight records (typed Parquet or raw lines of zipped CSV archives)
and two code dictionaries, and reports the busiest airports, the carriers
with most on-time flights, the leading carriers and destinations of each
airport, on-time arrivals by weekday and the causes of delay. Reports are
plain DataFrame functions; an incremental refresh keeps additive history
so that new months are added without re-reading old ones.
"""

__version__ = "0.1.0"
