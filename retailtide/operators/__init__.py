"""DataFrame transformations that process all tickers at once.

Daily history has one bar per ticker and date, so a window partitioned by ticker is bounded by the
number of dates. Ticks per ticker, tickers per date and members per list are unbounded, so they are
aggregated map-side or split across partitions by ``skew`` and ``ordering``.
"""
