"""Streaming jobs that incrementally update a table from a directory of incoming Parquet files.

Each run processes the files added since the previous run and then stops. Checkpoints and state are stored
under the job's ``output_dir``, so a restart neither loses nor duplicates data.
"""
