"""tarmac: flight on-time analytics as Spark DataFrame jobs.

The package turns a raw delivery of on-time flight records into profiled,
validated, explored and modelled tables.  Every operator takes and returns
Spark DataFrames (or MLlib estimators) and leaves planning to Catalyst:

* ``sources``    typed loads of CSV files or of a table of raw CSV lines
* ``functions``  column expressions shared by the operators
* ``operators``  profiling, quality rules, grouped statistics, sampling,
                 de-duplication, revisions, features and models
* ``streaming``  Structured Streaming versions of the load, merge and
                 running statistics
* ``plans``      the flight-delay jobs, one function per job, each taking a
                 session and the folder that holds the tables
"""

__all__ = ["flights", "session"]
