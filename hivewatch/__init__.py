"""hivewatch: batch and streaming analytics for fleets of building sensors on Spark.

The library loads a sensor inventory into a keyed metadata table, turns raw feed
lines into typed readings and sliding-window statistics, rolls those up by UTC
day, merges partial writes into stored tables, and searches the inventory by
field, text, date and distance.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst can prune, push down and pipeline it; I/O stays in ``sources`` and the
jobs in ``plans`` and ``streaming``.

Timestamps are held in memory as Spark ``TIMESTAMP`` values and stored on disk
as UTC wall-clock ``TIMESTAMP_NTZ``, the layout of the feed's own tables.
"""

from hivewatch.session import build_session, checkpoint_root, work_dir

__all__ = ["build_session", "checkpoint_root", "work_dir"]
