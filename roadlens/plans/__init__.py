"""Ready jobs: each reads the tables it needs from a folder and returns its result.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds one Parquet
file or folder per table (``position_reports.parquet`` and so on).
"""
