"""Small made-up corpora for the tests, with null, empty, repeated and long rows."""

import random
import re

SYLLABLES = ["ka", "mo", "ri", "te", "su", "na", "vel", "dor", "il", "pa", "ze", "qui"]


def prose(words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


def corpus() -> list[tuple]:
    """(doc_id, text, source): copies, near copies and shared passages among unrelated texts."""
    base, shared = prose(120, 1), prose(60, 2)
    near = base.split()
    near[50] = "changed"
    texts = [base, base, " ".join(near), base.upper(), prose(90, 3) + " " + shared, shared + " " + prose(80, 4), prose(3000, 5) + "\n" + shared + " é", "", None, "   \t", "one", "one", "One two three", "ünï " * 40, prose(40, 6)]
    rows = [(i, text, ["b", "a", None][i % 3]) for i, text in enumerate(texts)]
    return [*rows, rows[4], (None, base, "a"), (99, prose(70, 7), "a")]


def tokens(text: str | None) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def shingles(text: str | None) -> set[tuple]:
    words = tokens(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def grouped(ids: list, linked) -> dict:
    """Smallest id reachable from each, by comparing all pairs."""
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: top(i) for i in ids}
