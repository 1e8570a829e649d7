"""tillwise: hourly shop-sales analytics on Apache Spark.

Cleans hourly till sheets landed as text, sets a target for every hourly slot from the same
slot one and two weeks earlier, summarises days and weeks against those targets, builds the
report tables behind a sales dashboard, and backtests seasonal-mean, linear and tree-ensemble
forecasts walk-forward by week. Every job is a DataFrame plan over many series at once; the
series key is ``(shop_code, counter)``.
"""

SERIES = ("shop_code", "counter")

__all__ = ["SERIES"]
