"""Domain jobs.

Each module offers DataFrame-to-DataFrame functions that compose with
``DataFrame.transform`` and, at its end, job entry points named ``*_job``
that take ``(spark, base_dir)``: the folder holding the raw landing tables.
"""
