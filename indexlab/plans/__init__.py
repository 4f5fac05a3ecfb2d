"""End-to-end jobs.

Each job takes a session and the folder holding the input tables (one
parquet file or folder per table, named after the table) and returns the
finished DataFrame.  Jobs that write (snapshots, published tables) write
under the session's shared checkpoint folder unless told where.
"""
