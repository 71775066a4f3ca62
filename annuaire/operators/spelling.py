"""Misspelt names found by the letters that may be missing from them.

Two names within ``k`` inserted, deleted or replaced characters of each other become equal
once the right characters, at most ``k``, are left out of each. Every name is therefore listed
under all forms with up to ``k`` characters left out, names that share a form are compared,
and no others. Forms are joined by a hash, so that only the comparison decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened_forms(name: Column, k: int) -> Column:
    """All forms of a name with up to ``k`` characters left out."""
    def one_less(form: Column) -> Column:
        places = F.when(F.length(form) > 0, F.sequence(F.lit(1), F.length(form))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form))))

    forms = F.array(name)
    for _ in range(k):
        forms = F.array_distinct(F.concat(forms, F.flatten(F.transform(forms, one_less))))
    return forms


def similar_names(names: DataFrame, known: DataFrame, k: int = 2) -> DataFrame:
    """Pairs of ``name`` and ``known`` within ``k`` changes, with their ``distance``; both tables hold distinct names."""
    # Names that differ more in length are further apart, which spares very long texts.
    longest = known.agg(F.max(F.length("known"))).first()[0] or 0
    left = names.where(F.length("name") <= longest + k)

    def forms(df: DataFrame, column: str) -> DataFrame:
        return df.select(column, F.explode(F.transform(shortened_forms(F.col(column), k), lambda f: F.xxhash64(f))).alias("form"))

    pairs = forms(left, "name").join(forms(known, "known"), "form").where(F.abs(F.length("name") - F.length("known")) <= k)
    return pairs.select("name", "known").distinct().withColumn("distance", F.levenshtein("name", "known")).where(F.col("distance") <= k)
