"""parcelcast: shipment-event analytics on Spark.

Lands JSON shipment events, cleans them into a processed zone, derives
calendar, weight, distance and categorical features, attaches a reproducible
synthetic transit-time label, profiles the zones, trains and compares MLlib
regressors, and scores requests in batch or as a stream.

Every operator is a function from Column to Column or DataFrame to DataFrame,
so jobs compose into one lazy Catalyst plan.
"""

__version__ = "0.1.0"
