"""Structured Streaming jobs with checkpointed state.

Each job has a ``start_*`` function that starts the query from a source, a
sink and a checkpoint location given as parameters, and a job function of
``(spark, root)`` that drains the given tables as streams and returns the
sink's final contents.
"""
