"""Working names for input columns, so that no input name can clash with an operator's own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def renamed(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The frame with columns in_0, in_1, ... and where each column went."""
    names = {c: f"in_{i}" for i, c in enumerate(df.columns)}
    return df.toDF(*names.values()), names


def restored(df: DataFrame, names: dict[str, str], added: tuple[str, ...]) -> DataFrame:
    """Input columns under their own names, then the added ones, which replace input columns of that name."""
    return df.select(*[F.col(n).alias(c) for c, n in names.items() if c.lower() not in added], *added)
