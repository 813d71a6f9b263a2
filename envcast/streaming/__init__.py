"""Structured Streaming jobs over landed feed files.

Streams read a landing folder of Parquet files in arrival order.  State is
checkpointed under the job's checkpoint folder, and every sink is either
Spark's exactly-once file sink or a ``foreachBatch`` writer that replaces the
output of its batch id, so a restarted query neither loses nor repeats rows.
"""
