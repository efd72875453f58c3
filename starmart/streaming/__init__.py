"""Structured Streaming jobs over the live activity log.

Sources are file streams: raw log files landing under a folder (any depth), or staged log
rows landing as Parquet files.  Each job writes through ``foreachBatch`` into committed table
folders, labelling every append with the micro-batch id, so a restart that replays a batch
from the checkpoint finds it already committed and writes nothing twice (exactly once).

Windowed counts use Spark's streaming aggregation state without a watermark: a window's state
is one row, and the number of windows grows with the time span, not with the rows, so no late
row is ever dropped.  Results that need distinct counts or whole-listener recomputation keep
per-batch partial results in tables and combine them when read.
"""
