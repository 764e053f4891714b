"""Structured Streaming jobs that process files as they arrive.

Changes can be days late and none may be dropped, so there is no watermark, and without one Spark's
state store could never evict anything. The jobs therefore keep their state in tables that are
partitioned by day or key. A micro-batch reads only the partitions that it affects.

The entry points take ``(spark, data_dir)``, process all available files and return the
stored result. Calling one again with the same ``target`` resumes from its checkpoint.
"""
