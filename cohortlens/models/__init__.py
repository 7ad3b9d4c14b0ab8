"""Feature preparation and model fitting with ``pyspark.ml``."""
