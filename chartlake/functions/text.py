"""Text normalisation that Spark has no built-in for.

Unicode NFKC normalisation and full case folding are not Spark SQL functions,
so titles go through one vectorised pandas UDF (Arrow batches, no per-row
Python call); everything else stays JVM-side.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package to run the UDF.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_title_text(text: str | None) -> str | None:
    """NFKC, full case folding, runs of white space to one space, trimmed."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).casefold()
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def _normalize_title(titles: pd.Series) -> pd.Series:
    return titles.map(normalize_title_text, na_action="ignore")


def normalized_title(title: str | Column) -> Column:
    """Title key for matching re-uploads: case, spacing and Unicode form do not matter."""
    return _normalize_title(F.col(title) if isinstance(title, str) else title)
