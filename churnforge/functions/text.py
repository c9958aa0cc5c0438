"""Text normalisation expressions.

Spark's ``initcap`` only starts a word after a space; the warehouse treats
every run of letters/digits as a word (``month-to-month`` becomes
``Month-To-Month``), so the value is split into alternating word / non-word
runs and each run is capitalised on its own, all inside the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alternating runs of letters/digits and of everything else.
_RUNS = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"

# Complaint texts longer than this are free-text agent notes, not themes.
THEME_MAX_LENGTH = 60


def word_initcap(col: Column) -> Column:
    """Trim, then upper-case the first character of each letter/digit run and lower the rest."""
    trimmed = F.trim(col)
    runs = F.regexp_extract_all(trimmed, F.lit(_RUNS), 1)
    capped = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    )
    return F.when(trimmed.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(capped, ""))


def yes_flag(col: Column) -> Column:
    """True when the trimmed value is exactly 'Yes'; null stays null."""
    return F.trim(col) == F.lit("Yes")


def normalise_theme(col: Column) -> Column:
    """Theme name of a complaint text: word-capitalised; null when blank or a long free-text note."""
    name = word_initcap(col)
    return F.when(
        (F.trim(col) != "") & (F.length(F.trim(col)) <= THEME_MAX_LENGTH), name
    ).otherwise(F.lit(None).cast("string"))
