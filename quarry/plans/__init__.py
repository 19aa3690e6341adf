"""Workload jobs: houses, salaries, air quality and titles.

Each module binds the generic operators to one file layout. Functions named
after a result take ``(spark, data_dir)`` and read the tables they need from
``data_dir``; the functions they call take DataFrames.
"""


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A path a file stream source accepts for stored table ``name``.

    A stream source lists a folder; the glob also matches a table stored as
    a single file.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"
