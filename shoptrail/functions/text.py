"""Text helpers: search-term normalisation, label cleaning, URL hosts."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions here run on executors; ship them by value so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _normalise_term(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).lower().split())


@F.pandas_udf(T.StringType())
def search_term(values: pd.Series) -> pd.Series:
    """Search text in Unicode NFC, lower-cased, trimmed, with each run of
    Unicode white space (tab and U+00A0 included) made one space.

    Spark has no Unicode normalisation function, so this one step runs as an
    Arrow-batched pandas UDF.
    """
    return values.map(_normalise_term)


def clean_label(c: Column | str) -> Column:
    """A label trimmed of Unicode white space at both ends and lower-cased."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))


def url_host(url: Column | str) -> Column:
    """Lower-cased host: the text after the first '://' up to the next '/',
    '?', '#' or the end; null when the url has no '://'."""
    u = _col(url)
    return F.when(
        F.instr(u, "://") > 0,
        F.lower(F.regexp_extract(u, r"^.*?://([^/?#]*)", 1)),
    )
