"""Small invented documents for tests: copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, component_id string, size string, key int, _words int"


def sentence(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def documents(seed: int = 1, count: int = 60) -> list[tuple]:
    """Rows of SCHEMA: the extra columns carry names that the operators use themselves."""
    rng = random.Random(seed)
    passage = sentence(rng, 70)
    texts = [sentence(rng, rng.randrange(5, 120)) for _ in range(count)]
    for i in range(0, count, 5):
        texts.append(texts[i])
        texts.append(texts[i] + " tail")
        texts.append(f"{sentence(rng, 12)} {passage} {sentence(rng, 9)}")
    texts += [None, "", " \n\t ", "A", "a b", "É ß 漢字 ñ", "x" * 3000, "same " * 400, "same " * 401]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[k], "en" if i % 3 else None, f"s{k % 4}" if k % 7 else None, None, "c", None, i, 5)
            for i, k in enumerate(order)]
