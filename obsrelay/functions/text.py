"""Text helpers for entity labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of cased letters, and the text between them.
_LETTER_RUNS = r"(\p{LC}+|\P{LC}+)"


def title_label(key: Column) -> Column:
    """Label of an observed property: underscores to spaces, then title case.

    In every maximal run of letters the first letter is upper-cased and the
    rest lower-cased; digits, hyphens and other characters end a run, so
    ``co2eq_level`` reads ``Co2Eq Level`` and ``pH_value`` reads ``Ph Value``.
    """
    pieces = F.regexp_extract_all(F.replace(key, F.lit("_"), F.lit(" ")), F.lit(_LETTER_RUNS), 1)
    return F.array_join(F.transform(pieces, F.initcap), "")
