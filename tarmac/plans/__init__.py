"""The flight-delay jobs.

Each job is a function ``(spark, root)`` where ``root`` is the folder holding
the ``flights``, ``flight_lines`` and ``flight_revisions`` Parquet tables.
Jobs return DataFrames; jobs that maintain tables also write them under the
session's checkpoint directory.
"""
