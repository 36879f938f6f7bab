"""End-to-end jobs.  Each takes a session and the folder holding the input tables
(``arrival_polls``, ``arrival_responses``, ``route_pages`` as Parquet) and returns
its result as a DataFrame; jobs that store a table write it and return it read back.

Modules also hold, beside each job, DuckDB SQL that states the same result over the
same tables; the test-suite compares the two.
"""
