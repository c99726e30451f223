"""learnlytics: analytics jobs for an online course platform, built on Spark DataFrames.

Every job is a plain function over DataFrames (``plans``) plus a thin runner that
reads the raw tables from a folder and returns the result.  Reusable building
blocks live in ``operators`` (as-of joins, sessionization, graph walks, set
similarity, sampling), column expressions in ``functions``, table readers and
writers in ``sources`` and the continuous jobs in ``streaming``.
"""

__all__ = ["session"]
