"""CSV with a leading, unnamed row index."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.sinks.writers import COMPRESSED, CSV_OPTIONS


def write_indexed_csv(df: DataFrame, path: str, index: str, compress: bool = False) -> None:
    """Replace ``path`` with headed CSV whose first, unnamed column is the column ``index``.

    Dates are written ISO (``yyyy-MM-dd``). Rows are written where they are, so the part
    files need not list them in order of the index. With ``compress`` they are gzip files.
    """
    others = [c for c in df.columns if c != index]
    named = df.select(index, *others).toDF("", *others)
    named.write.mode("overwrite").options(**CSV_OPTIONS, **(COMPRESSED if compress else {})).option("dateFormat", "yyyy-MM-dd").csv(path)
