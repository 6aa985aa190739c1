"""encore: a Spark-native build of music-venue and artist datasets.

The package turns stored inputs (scraped venue rows, fetched web pages,
stored API responses, a geocode table and building shapes) into curated venue
and artist tables: cleaned and deduplicated loads, ticketing flags, contact
details, building footprints, capacity estimates with bounds, artist
resolution by name, follower tiers and reports.

Every operator is a function from DataFrames to a DataFrame; nothing is
collected to the driver.  ``encore.jobs`` binds the operators to a folder of
Parquet input tables.

The few functions that run in Python workers (page extraction, name
similarity) are shipped by value, so executors need no installed copy of
this package; installing it on the cluster works as well.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
