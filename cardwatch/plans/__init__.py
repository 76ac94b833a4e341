"""Whole jobs over a data folder of raw tables (``<name>.parquet`` files).

Every function takes ``(spark, data_dir)`` and returns a DataFrame; the ones
whose purpose is to write (clean tables, exports, alerts, predictions) write
below the session's shared checkpoint folder and return what they wrote.
"""
