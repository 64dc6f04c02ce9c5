"""Structured Streaming jobs.

Each job keeps its checkpoint, state and output in one folder and can be restarted without losing
or duplicating rows. The watermark is based on report arrival time, never on a device's own clock.
Until the watermark passes, aggregates are buffered in Spark's state store and full reports on
disk. Detectors that depend on the order of a vehicle's reports apply the batch operators to the
reports released by the watermark, because group state would route all reports with a shared
vehicle id through a single task.

The ``run_<job>(spark, data_dir)`` functions replay a data folder's tables through a job.
"""
