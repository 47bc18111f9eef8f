"""Streaming jobs that update a store's tables, handling out-of-order data and restarts.

Late data is always accepted, so there is no watermark. Unbounded state is therefore kept in the
store, partitioned by date, and each batch reads only the affected partitions. Spark's own state
store holds only state that is bounded by the number of tickers.
"""
