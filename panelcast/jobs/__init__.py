"""Runnable jobs over the input tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds ``monthly_volume.parquet``, ``merchant_registry.parquet`` and
``tuning_candidates.parquet``. Jobs that must persist results write stage tables under
:func:`panelcast.session.table_root`.
"""
