"""metered: a Spark-native library for monthly taxi-trip analytics.

It cleans a month of raw trip deliveries, derives duration, pickup hour and
speed, stores the clean month partitioned by pickup hour behind a SQL table,
reports demand and fares by hour, zone and borough, profiles the inputs, and
trains, evaluates and saves an elastic-net fare model with MLlib.
"""

__version__ = "0.1.0"
