"""End-to-end pipelines over a dataset folder. Each takes ``(spark, folder)`` and returns a DataFrame.

Plans that write data create a new store in the session's shared folder and read their result back
from it. To work with a persistent store, use ``harborspark.jobs`` and ``harborspark.streaming``.
"""
