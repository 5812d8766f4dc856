"""The queries and jobs: each public function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the back-office tables as ``<name>.parquet``.  Jobs that write their
results put them in a new run folder under the session's output root and return what
they wrote, read back.
"""
