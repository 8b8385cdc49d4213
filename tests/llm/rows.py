"""Small corpora made up for the tests."""

import random

ODD_TEXTS = [None, "", " \n\t ", "One", "one", "x" * 3000, "a  b\n\nc ", "日本語 é 😀 " * 30]


def documents(spark, texts, **more):
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def prose(seed, words, vocabulary=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(words)]


def corpus():
    """Odd texts, unrelated ones, copies, near copies and texts that share a passage."""
    passage = prose(1, 60)
    texts = [*ODD_TEXTS, *[" ".join(prose(s, 90)) for s in range(10, 16)]]
    texts += [" ".join(prose(s, 30) + passage + prose(s + 1, 30)) for s in (20, 30, 40)]
    original = prose(50, 200)
    texts += [" ".join(original)] * 3
    for s in (60, 61, 62):
        changed = list(original)
        changed[s] = "changed"
        texts.append(" ".join(changed))
    return texts
