"""Jobs: each reads its input tables from a folder, runs on Spark, writes its
outputs under the session's shared folder and returns its result DataFrame.

Every job has the signature ``job(spark, data_dir, **parameters)``, where
``data_dir`` holds the input tables as ``<name>.parquet``.
"""
