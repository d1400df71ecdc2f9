"""Made-up texts and plain versions of the rules that the corpus operators follow."""

import random
import re

WORD = r"[^\x20\x09-\x0D]+"


def words(text, lower=False):
    text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(WORD, text)


def odd_texts(n=120, seed=1):
    """Null, empty, blank, short, repeated, edited and very long texts, with ids that have gaps."""
    r = random.Random(seed)
    vocabulary = ["the", "Word", "été", "x", "漢字", "and", "of", "lorem", "ipsum"] + [f"w{i}" for i in range(400)]
    base = [" ".join(r.choice(vocabulary) for _ in range(60)) for _ in range(12)]
    rows = [(1, None), (4, ""), (5, " \n\t"), (6, "one two"), (7, "ONE\ttwo"), (8, "one two"), (9, "word " * 30_000)]
    for i in range(n):
        w = r.choice(base).split(" ")
        for _ in range(r.choice([0, 0, 1, 2, 5])):
            w[r.randrange(len(w))] = r.choice(vocabulary)
        rows.append((20 + 3 * i, r.choice([" ", "\n", "  "]).join(w)))
    return rows
