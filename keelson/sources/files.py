"""Writing routed outputs: one output per route of a route column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_routes(df: DataFrame, route: str, targets: dict[str, str], mode: str = "errorifexists",
                 file_format: str = "parquet", drop_route: bool = True) -> None:
    """Write the rows of each route value to its own target.

    The input is computed once and persisted while the routes are written;
    rows whose route has no target are not written.
    """
    df = df.persist()
    try:
        for value, path in targets.items():
            part = df.where(F.col(route) == value)
            if drop_route:
                part = part.drop(route)
            part.write.mode(mode).format(file_format).save(path)
    finally:
        df.unpersist()
