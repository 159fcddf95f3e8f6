"""Structured Streaming jobs that update tables and models as files arrive.

Each job takes streaming DataFrames and a store, and returns the running query. By default it processes
the available files and stops; with an ``interval`` it keeps running. Checkpoints are kept in the
store alongside the output, so repeating the call resumes the query. Late rows are never dropped.
"""
