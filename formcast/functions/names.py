"""Name keys: match player names regardless of accents, Unicode form and spacing.

Spark has no built-in Unicode normaliser, so this is the one Python UDF in
the package. It is Arrow-batched (a pandas UDF) and jobs apply it to distinct
names only, never to every stat line.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def ascii_key(name: str | None) -> str | None:
    """NFKD, non-ASCII characters removed, each space replaced by an underscore; case kept."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
    return folded.replace(" ", "_")


def ascii_keys(names: pd.Series) -> pd.Series:
    """:func:`ascii_key` over one Arrow batch of names."""
    return names.map(ascii_key)


def name_key(c: str | Column) -> Column:
    """The name key of a string column (evaluated in Arrow batches on the executors)."""
    return pandas_udf(ascii_keys, StringType())(c)
