"""Small corpora that the tests build; all texts and credentials are made up."""

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = [a + b + c for a in "bdfgklmnprstv" for b in "aeiou" for c in ("n", "r", "s", "ll", "rt", "")]


def prose(seed: int, n: int, vocabulary: list[str] = WORDS) -> str:
    """``n`` random words in lines of about a dozen."""
    draw = random.Random(seed)
    return "".join(draw.choice(vocabulary) + draw.choice(["\n"] + [" "] * 11) for _ in range(n)).strip()


def edited(text: str, seed: int, n: int) -> str:
    """The text with ``n`` of its words replaced."""
    draw = random.Random(seed)
    words = text.split(" ")
    for at in draw.sample(range(len(words)), n):
        words[at] = "zz" + draw.choice(WORDS)
    return " ".join(words)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """(id, text): null, empty and blank texts, a very long one, other scripts, repeated rows and ids."""
    base = prose(1, 150)
    return [
        (1, base), (2, None), (3, ""), (4, " \t\n "), (5, "One."), (6, "Über ß naïve – 漢字 " * 4), (7, base),
        (7, base), (8, None), (8, "another text under a used id"), (None, base), (None, None),
        (9, prose(2, 60_000)), (10, edited(base, 3, 2)), (11, "same line\n" * 30), (12, "x\x0by\x0cz\x85w \xa0v"),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Rows (id, text) as documents with more columns, some under names that operators use themselves."""
    full = [(i, t, ["en", None, "de"][k % 3], None if k % 5 == 4 else f"src{k % 4}", len(t or ""), k, "role", -1) for k, (i, t) in enumerate(rows)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, id int, role string, size int"
    return spark.createDataFrame(full, schema).repartition(partitions)
