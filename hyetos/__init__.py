"""hyetos: rain-gauge network analytics on Spark.

Cleans hourly gauge records, reports data quality, computes statistics at
several time scales, extracts annual maxima, fits extreme-value distributions
and derives intensity-duration-frequency tables, design storms and catchment
runoff for every station at once, as DataFrame jobs keyed by ``station_id``.
"""

from hyetos.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
