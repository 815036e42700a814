"""Jobs that write data: building the database, ingesting raw inserts, merging and publishing.

Each job takes a ``database`` or ``output`` directory to write to. If omitted, the job does a dry
run in scratch storage, which returns the same result and is cleaned up when the application exits.
"""
