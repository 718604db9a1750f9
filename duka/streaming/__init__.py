"""Structured Streaming jobs over landing lines, stored sales and the object listing.

Every job reads a folder of Parquet files as a file stream, writes through
``foreachBatch`` into a sink whose batches are keyed by the micro-batch id (so a batch
replayed after a restart overwrites itself instead of doubling), and keeps its progress
in a checkpoint location.  ``run_to_completion`` drives a query over everything
available and stops, which is how a scheduled run or a test uses them.
"""
