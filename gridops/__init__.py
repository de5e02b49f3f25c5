"""Power grid telemetry analytics on Spark, covering smart meters, service trucks and storms.

Every runnable job is listed in :mod:`gridops.jobs`.
"""

__version__ = "0.1.0"
