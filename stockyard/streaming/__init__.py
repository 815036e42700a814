"""Structured Streaming jobs that process new files in the export's table folders.

Each job stores its checkpoint under ``output`` and resumes from it when rerun with the same folder.
By default a call processes all available data and returns the current result; see :class:`Pace`.

Orders can arrive months late and rows can be redelivered at any time, so the jobs use no watermarks
and never drop late data. State therefore grows with the data. It is stored in RocksDB, or in
partitioned tables where each micro-batch rewrites only the affected partitions.
"""
