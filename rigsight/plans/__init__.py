"""The jobs: functions of a session and a data folder that return a result table.

Jobs that also write tables take an ``output_dir``. Running one again into the same folder replaces
its tables; without a folder, each run gets a new one on shared storage.

Beside each module, one ending in ``_sql`` states its jobs' results in plain single-machine SQL.
The tests run those statements in DuckDB and compare.
"""
