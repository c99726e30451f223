"""Text cleanup expressions.

Most are built-in Spark string functions and run inside generated code.  The
one exception is Unicode compatibility normalization (NFKC), which Spark SQL
lacks; it is an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters removed from both ends of padded codes and e-mail addresses.
WHITESPACE = " \t\n\r\f\u000b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim white space (not only blanks) from both ends."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def norm_code(c) -> Column:
    """A categorical code trimmed and lower-cased: ' Video_Play  ' -> 'video_play'."""
    return F.lower(strip_ws(c))


def norm_upper(c) -> Column:
    return F.upper(strip_ws(c))


def collapse_ws(c) -> Column:
    """Every run of white space becomes one blank; the ends are trimmed."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def nonblank_or_null(c) -> Column:
    c = _col(c)
    return F.when(F.length(c) > 0, c)


@F.pandas_udf(T.StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC form (full-width letters become ASCII, ligatures split)."""
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else None)


@F.pandas_udf(T.StringType())
def nfkc_lower(s: pd.Series) -> pd.Series:
    """NFKC form, then lower case (both by Python's Unicode tables)."""
    return s.map(lambda v: unicodedata.normalize("NFKC", v).lower() if isinstance(v, str) else None)


# An e-mail address: local part of ASCII letters, digits and . _ % + -, then @ and
# two or more dot-separated labels of ASCII letters, digits and hyphens.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
# A phone number: optional +, then at least seven digits with blanks or hyphens
# between them, not touching a letter or digit on either side.
PHONE_PATTERN = r"(?<![\p{L}\p{Nd}])\+?[0-9](?:[ -]*[0-9]){6,}(?![\p{L}\p{Nd}])"

# Markup removal: a tag runs from '<' to the next '>'.
TAG_PATTERN = r"<[^>]*>"
# The entities decoded in forum text, with their replacements; '&amp;' comes last
# so that decoding is a single pass ('&amp;lt;' becomes '&lt;', not '<').
HTML_ENTITIES = [("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'),
                 ("&#39;", "'"), ("&amp;", "&")]
ENTITY_PATTERN = r"&(?:nbsp|amp|lt|gt|quot|#39);"


def count_matches(c, pattern: str) -> Column:
    """Number of non-overlapping left-to-right matches of ``pattern``."""
    return F.size(F.regexp_extract_all(_col(c), F.lit(pattern), 0)).cast("int")


def strip_html(c) -> Column:
    text = F.regexp_replace(_col(c), TAG_PATTERN, "")
    for entity, plain in HTML_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return collapse_ws(text)
