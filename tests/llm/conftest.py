import pytest

from sevkit.llm import textbuf

WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll ledge marsh notch oasis prairie quarry ridge shoal tundra".split()


def prose(seed: int, n: int) -> str:
    """Invented text of ``n`` words."""
    out = []
    for i in range(n):
        seed = (seed * 1103515245 + 12345 + i) % (1 << 31)
        out.append(WORDS[(seed >> 8) % len(WORDS)] + str((seed >> 13) % 50))
    return " ".join(out)


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up rows with nulls, empty and long texts, exact and near copies, and a clashing extra column."""
    base, long = prose(1, 120), prose(2, 30_000)
    near = base.split()
    near[60] = "changed"
    rows = [
        (1, base, "en", "a"), (2, " ".join(near), "en", "a"), (3, base.replace(" ", "\n\t", 3), "en", None),
        (4, None, None, "b"), (5, "", "en", "b"), (6, " \t\n", None, ""), (7, long, "en", "c"), (8, "one two", "de", "c"),
        (9, "one two", None, "c"), (10, "12345 !!", "de", "a"), (11, prose(3, 200) + " " + base, "en", "b"),
        (12, "grüße über straße \U0001f600 ñandú", "de", None),
    ]
    return spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, lang string, source string, size string").repartition(3)


@pytest.fixture(scope="session")
def empty(documents):
    return documents.limit(0)


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(textbuf.slices, "__defaults__", (4096,))
