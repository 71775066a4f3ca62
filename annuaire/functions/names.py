"""Names reduced to what people mean by them: no case, accents or punctuation."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain(text: str | None) -> str:
    """Upper-case words of letters and digits without diacritics, with single spaces between them."""
    bare = (c for c in unicodedata.normalize("NFD", (text or "").upper()) if not unicodedata.combining(c))
    return " ".join("".join(c if c.isalpha() or c.isdecimal() else " " for c in bare).split())


def plain_name(column: str | Column) -> Column:
    """:func:`plain` of a text column, in batches; Spark has no function that splits off diacritics."""
    @F.arrow_udf(T.StringType())
    def reduce_names(texts: pa.Array) -> pa.Array:
        return pa.array(map(plain, texts.to_pylist()), pa.string())

    return reduce_names(column)
