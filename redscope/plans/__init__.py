"""Complete jobs and report tables, each a function of (spark, data_dir).

``data_dir`` is a folder holding the tables as ``<name>.parquet``.  Jobs that
write (ingest, preparation, training, scoring) also take an output folder; when
none is given they write below the session's shared checkpoint folder.
"""
