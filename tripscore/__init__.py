"""Trip aggressiveness scoring on Spark.

Vehicle speed samples (``trip``) and engine samples (``drive``) are paired on
vehicle, trip and exact time, summarised per trip, joined to per-trip
hard-brake counts (``accel``), turned into hourly rates and percentile
buckets, and used to train and apply a boosted-tree regression model.  Every
step is a DataFrame transformation, so the work runs distributed and scales
with the cluster.
"""

__version__ = "0.1.0"
