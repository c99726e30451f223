"""The platform's jobs.

Each job is a pure function over DataFrames plus a runner ``name(spark, base_dir)``
that reads the raw tables under ``base_dir`` and returns the result.  Jobs whose
result can be stated in SQL carry that statement as a module constant; the test
suite checks the job against it.
"""
