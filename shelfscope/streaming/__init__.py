"""Continuous versions of the load, demand and merge jobs (Structured Streaming).

Sources are folders where new Parquet files land; progress and operator state
live in a checkpoint folder, so a stopped query resumes where it left off.
"""
