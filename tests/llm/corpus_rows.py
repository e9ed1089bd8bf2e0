"""Small invented documents for the tests of the corpus operators, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, blob string, secrets string, start int"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("aeinorstlu") for _ in range(rng.randint(2, 9))) for _ in range(n)]


def documents(spark, texts):
    """One row per text, with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", None, None if t is None else len(t), "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    base = words(1, 400)
    near = [*base[:200], "changed", *base[201:]]
    passage = " ".join(words(2, 60))
    return [
        None, "", " \n\t ", "one", "two words", "Ünïcode   spaces \x85 and \x1c separators é",
        " ".join(base), " ".join(base), " ".join(near), " ".join(base).upper(),
        f"before {passage} after", f"{passage}", " ".join(words(3, 80)) + "\n" + passage + "\n" + passage,
        "ab" * 700, "same line\nsame line\n\n\nsame line", "na " * 90, "\U0001F600é" * 150, " ".join(words(4, 30_000)),
    ]
