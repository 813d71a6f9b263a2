import random
from collections import Counter

import numpy as np

from envcast.llm.spelling import LETTERS, letter_runs, near_words, spelling_forms


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _expected(words, letters=7, least=2, ratio=10):
    """All pairs of words, by the definition."""
    n = {w: c for w, c in Counter(words).items() if len(w) >= letters and c >= least}
    near = {w: [x for x in n if x != w and _one_edit(w, x)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        form[w] = best if best is not None and n[best] >= ratio * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return rows


def test_near_words_of_equal_and_adjacent_length():
    r = random.Random(1)
    for _ in range(30):
        size = r.randrange(1, 6)
        a, b = (["".join(r.choice("abÿ") for _ in range(size + more)) for _ in range(20)] for more in (0, r.randrange(2)))
        matrix = [np.array([[ord(c) for c in w] for w in part]) for part in (a, b)]
        found = set(zip(*(x.tolist() for x in near_words(*matrix))))
        assert found == {(i, j) for i, x in enumerate(a) for j, y in enumerate(b) if _one_edit(x, y)}


def test_forms_and_roots_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(2)
    words = []
    for _ in range(12):
        word, n = "".join(r.choice(LETTERS if r.random() < 0.5 else "abc") for _ in range(r.randrange(6, 12))), 2000
        while n > 1:  # a chain of ever rarer spellings
            words += [word] * n
            at = r.randrange(len(word))
            word = r.choice([word[:at] + word[at + 1 :], word[:at] + r.choice("abcé") + word[at:], word[:at] + r.choice("abc") + word[at + 1 :]])
            n //= r.choice([3, 10, 12])
    words += ["a" * 3000] * 40 + ["a" * 3001] * 2 + ["abcdefg", "abcdefgh"] * 5 + ["short"] * 9
    table = spark.createDataFrame([(w,) for w in words] + [(None,)], "word string").repartition(5)
    rows = spelling_forms(table).collect()
    assert len(rows) == len({row["word"] for row in rows}) and {tuple(row) for row in rows} == _expected(words)
    assert spelling_forms(table.limit(0)).count() == 0


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Straße, ÉTÉ-x été_ABC Ω日a"), (2, None), (3, "")], "doc_id long, text string")
    assert [r["word"] for r in letter_runs(docs).collect()] == ["straße", "ÉtÉ", "x", "été", "abc", "a"]
    assert [r["word"] for r in letter_runs(docs, least=4).collect()] == ["straße"]
