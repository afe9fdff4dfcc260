"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and a warehouse and returns the running
query. Checkpoints are stored in the warehouse, so a restarted job resumes where it left off. With
``every=None`` a job processes all available data and stops; with a trigger interval it keeps running.
"""
