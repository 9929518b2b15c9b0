"""Small document tables with odd rows, invented for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, digest int, row string"


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abdeilmnorst") for _ in range(r.randint(2, 7))) for _ in range(n))


def documents(spark, texts):
    """One row per text; the last three columns have names that operators also use."""
    rows = [(i, t, "xx", [None, "b", "a"][i % 3], None if t is None else len(t), "s", i, "r") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    long = words(1, 400)
    return [None, "", " \t\n", "one", "one", long, long, long + " end", words(2, 60), "É日本 ▁x  two", None, words(3, 900), long.replace(" ", "  ")]
