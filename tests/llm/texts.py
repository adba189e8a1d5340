"""Small tables for the tests of training-data operators. All texts are made up for the tests."""

import random

DOCUMENT = "doc_id long, text string, source string, lang string"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def prose(seed: int, words: int) -> str:
    """Random words in sentences of ten."""
    make = random.Random(seed)
    out = ["".join(make.choices(SYLLABLES, k=make.randint(2, 4))) for _ in range(words)]
    return " ".join(word + "." if i % 10 == 9 else word for i, word in enumerate(out))


def documents(spark, rows):
    """A documents table from (doc_id, text) rows."""
    return spark.createDataFrame([(doc_id, text, None, "en") for doc_id, text in rows], DOCUMENT)


def odd_texts():
    """Null, empty and blank texts, a repeated row, a missing id and one very long text."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, prose(5, 40)), (5, prose(5, 40)), (None, prose(6, 40)), (7, prose(7, 30_000))]
