"""Small made-up documents for the corpus tests, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, chunk int, score string"


def documents(count: int = 60, seed: int = 7) -> list[tuple]:
    """Random prose with copies, shared passages, nulls, blanks, a repeated row and a very long text."""
    rng = random.Random(seed)
    words = ["River", "stone", "été", "über", "the", "of", "and", "cloud.", "x1", "Ñandú,"] + [f"w{i}" for i in range(60)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = prose(45)
    texts = [prose(rng.randint(1, 120)) for _ in range(count)]
    texts[3] = texts[5] = texts[9]
    texts[7] = f"{prose(20)}\n{shared}\t{prose(10)}"
    texts[8] = f"{shared} {prose(30)} {shared}"
    texts[10:14] = [None, "", " \n\t ", "One"]
    texts[14] = prose(30_000)
    rows = [(i, t, "en" if i % 3 else None, "hot", None, 1, "own") for i, t in enumerate(texts)]
    return [*rows, rows[20], (None, texts[21], None, None, None, None, None), (None, None, None, None, None, None, None)]
