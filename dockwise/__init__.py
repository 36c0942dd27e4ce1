"""dockwise: bike-share station analytics on Spark.

Station status and information feeds (GBFS style) and hourly weather
forecasts are loaded into snapshot tables, modelled into a station
dimension and a snapshot fact, and summarised into hourly and daily marts,
quality checks, risk lists and bike rebalancing plans.  Every job is a
DataFrame transformation; Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
