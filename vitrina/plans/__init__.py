"""The shop's batch jobs, one module per area.

Every job has a DataFrame form (tables in, result out) and a ``run_<job>(spark, tables_dir)``
form that reads the tables it needs from a folder of Parquet tables.
"""
