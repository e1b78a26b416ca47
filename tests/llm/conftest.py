import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, component_id string, _id int, quality string"
SYLLABLES = {"en": ["the", "ing", "her", "and", "ou", "sh"], "fr": ["eau", "que", "ier", "oir", "é", "le"]}


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Invented words, made up for the tests."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents with nulls, repeated rows and ids, copies, near copies, empty and very long texts."""
    rows = [(i, prose(i, 30 + i, "fr" if i % 3 else "en"), "fr" if i % 3 else "en", f"s{i % 4}") for i in range(40)]
    rows += [(100 + i, prose(7, 200), "en", "s0") for i in range(20)]
    rows += [(3, rows[3][1], rows[3][2], rows[3][3])] * 2 + [(5, prose(99, 10), "en", None)]
    rows += [(200, prose(8, 400), "en", "s1"), (201, prose(8, 400) + " end", "en", "s1")]
    rows += [(300, None, None, None), (301, "", "en", "s2"), (None, "12 % !", None, "s2"), (302, " \n\t ", None, "s0")]
    rows += [(400, prose(11, 60_000), "en", "s3"), (401, "x" * 50_000, None, "s3"), (402, "\u00a0 a\x1cb \u4e2d\u6587 \U0001f600", "en", "s3")]
    return [(*r, 1, 2, "x", 3, "y") for r in rows]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
