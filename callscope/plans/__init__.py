"""Jobs over a folder of the delivered tables.

Each job takes ``(spark, folder)`` and returns a DataFrame; the folder holds
``member_calls``, ``call_deliveries``, ``sentiment_signals`` and ``agents`` as
Parquet.  Jobs that write take an output folder, defaulting to a fresh folder
under the session's checkpoint directory.
"""
