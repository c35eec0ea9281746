"""Ready-to-run jobs over a folder of raw extracts.

Every job takes ``(spark, source_dir)``, reads the tables it needs from
``source_dir`` (one ``<table>.parquet`` per table) and returns a DataFrame, with the
business defaults of the chain: reporting date 2024-01-30, seven- and thirty-day
windows, top five, and so on.  Jobs that write (curation runs, outboxes, streams)
put their output in a fresh folder under the session's ``spark.checkpoint.dir``.

Where a job's answer can be stated in SQL, the statement sits beside it as
``<job>.sql`` and :func:`reference_sql` returns it; it runs on DuckDB over the raw
tables registered as views under their own names, and the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement that states what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have a reference SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
