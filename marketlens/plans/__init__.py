"""Analysis jobs, one module per subject area.

Every job is a function ``job(spark, src_dir)`` that reads the raw tables of
``src_dir`` and returns a lazy DataFrame (ingest jobs also write their clean
table and quarantine under the session's shared checkpoint folder).
"""
