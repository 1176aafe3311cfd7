"""Runnable jobs: each takes a session and the folder holding the input tables.

Input tables are Parquet files named after the table (``listings.parquet``,
``listing_lines.parquet``, ``listing_updates.parquet``) inside that folder.
Jobs that publish results write them under the session's checkpoint
directory (see ``shelfscope.workspace``).
"""
