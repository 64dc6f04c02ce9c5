"""Batch jobs, grouped by domain.

Each module has DataFrame transforms, which expect reports with all eight fields, and
``run_<job>(spark, data_dir)`` entry points that apply them to the tables in a data folder. A job
that writes its result also takes an ``output_dir``, which defaults to a new folder under
``spark.checkpoint.dir``.
"""
