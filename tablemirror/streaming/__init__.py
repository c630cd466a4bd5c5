"""Structured Streaming versions of the incremental jobs.

Every stream reads a source table's folder as a file stream (each new file is new rows), keeps
its progress in a checkpoint under the shared folder, and writes with an exactly-once effect:
either through Spark's file sink (whose commit log ignores replayed batches) or through
``foreachBatch`` into store segments named by batch id (a replayed batch finds its segment
committed and writes nothing). No watermark is used, so late rows are never dropped; results
merge by rules that do not depend on arrival order (latest version, latest date, any flag).
"""
