"""Ready-made queries: each takes ``(spark, base_dir)`` and returns a lazy DataFrame.

``base_dir`` is a folder holding the export's tables as ``<name>.parquet``
(``raw_events``, ``param_registry``, ``label_maps``, ...).
"""
