"""Text cleanup expressions. Plain ``trim`` strips only spaces; these strip and collapse
every kind of whitespace (tabs, newlines, ...)."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's Python helpers to the executors by value, so that they run even
# where the package is not installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The characters of the regular-expression class \s: space, tab, newline, vertical tab,
# form feed and carriage return.
WHITESPACE_CHARS = " \t\n\x0b\f\r"
_WHITESPACE_RUN = r"\s+"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace (the characters of ``\\s``). Only the ends
    are examined, so long texts cost no more than short ones."""
    return F.trim(col, F.lit(WHITESPACE_CHARS))


def collapse_ws(col: Column) -> Column:
    """Turn every run of whitespace into a single space."""
    return F.regexp_replace(col, _WHITESPACE_RUN, " ")


def empty_to_null(col: Column) -> Column:
    return F.nullif(col, F.lit(""))


def normal_address(col: Column) -> Column:
    """The form in which addresses are compared: upper case, single inner spaces, no outer ones."""
    return collapse_ws(strip_ws(F.upper(col)))


def _fingerprint(name: str | None) -> str | None:
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()
    kept = "".join(ch if (ch.isalnum() or ch.isspace()) else "" for ch in bare)
    tokens = sorted(set(kept.split()))
    return " ".join(tokens)


@F.pandas_udf(StringType())
def name_fingerprint(names: pd.Series) -> pd.Series:
    """Key-collision fingerprint of a name: accents and punctuation removed, lower case,
    distinct tokens sorted by code point. Spark has no Unicode decomposition built in, so
    this small helper runs vectorised over Arrow batches."""
    return names.map(_fingerprint)
