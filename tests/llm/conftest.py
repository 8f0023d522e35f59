import random

import pytest

#: All texts here are made up for the tests, addresses and numbers included.
PARTS = [
    "Write to ann.lee@mail.example.org or call +49 (0)30 1234-5678 today.",
    "Card 4111 1111 1111 1111, not 4111 1111 1111 1112; host 10.0.0.255, not 10.0.0.256.",
    "Home | News | Sport | Weather | Contact",
    "By using this site you accept the Terms of Service",
    "#### $$$$ **** &&&& ||||",
    "Größe 日本語 é \U0001f600 ▁   end",
    "Released under the MIT License.",
]


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(["river", "Stone", "walks", "under", "seven", "lamps", "cold", "grain", "ümlaut", "of", "the"]) + str(rng.randrange(40))
                   + rng.choice([" ", " ", " ", ", ", "\n", "  "]) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """{id: text} with copies, near copies, odd and empty texts, and one long text."""
    base = [_prose(i, 120) for i in range(12)]
    out = [None, "", " \n\t ", "One", "one", "two words", "Two  WORDS", "a b c", *PARTS, "\n".join(PARTS), "\n".join(PARTS * 3)]
    out += base + base[:4] + [t.upper() for t in base[:2]] + [t + " tail" for t in base[2:6]] + [t + _prose(99, 12) for t in base[5:9]]
    out += ["same line\n" * 40, _prose(50, 30_000), "x" * 50_000, base[0] + " " + base[1]]
    return {3 * i - 30: t for i, t in enumerate(out)}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names clash with those that operators use."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", 1, "x", 2) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long, lines string, size int").repartition(3).cache()
