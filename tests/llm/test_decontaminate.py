import random

import numpy as np

from dropwise.llm.decontaminate import EDIT, find_leaks, similarity

ITEMS = "item_id long, text string"


def _align(item, passage):
    best = 0
    rows = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, x in enumerate(item, 1):
        for j, y in enumerate(passage, 1):
            rows[i][j] = max(0, rows[i - 1][j - 1] + (1 if x == y else EDIT), rows[i - 1][j] + EDIT, rows[i][j - 1] + EDIT)
            best = max(best, rows[i][j])
    return best / len(item)


def test_alignment_equals_a_plain_one():
    rng = np.random.default_rng(2)
    items, passages = rng.integers(0, 4, (50, 9)), rng.integers(0, 4, (50, 14))
    sizes = rng.integers(1, 10, 50)
    items[np.arange(9) >= sizes[:, None]] = -1
    want = [_align(a[:n].tolist(), b.tolist()) for a, n, b in zip(items, sizes, passages)]
    assert np.allclose(similarity(items, sizes, passages), want)


def test_finds_exact_and_edited_copies_only(spark, make_docs):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(400)] + ["the", "of"] * 100
    items = [(i, " ".join(rng.choices(words, k=rng.randint(12, 50)))) for i in range(20)]
    items += [(90, "forty two"), (91, None), (92, " ")]

    def text(*inside):
        return " ".join([*rng.choices(words, k=rng.randint(5, 200)), *inside, *rng.choices(words, k=rng.randint(0, 200))])

    rows, want = [(500, None), (501, ""), (502, "the"), (503, text("forty", "TWO"))], {(503, 90)}
    for i in range(60):
        item = items[i % 20][1].split()
        if i < 20:
            rows.append((i, text(*item)))
        elif i < 40:
            for at in range(4, len(item), 9):
                item[at] = "changed"
            rows.append((i, text(*item, *item)))
        else:
            rows.append((i, text(*item[:len(item) // 4])))
        if i < 40:
            want.add((i, i % 20))
    docs = make_docs(rows, ["1 as id", "2 as item", "3 as doc"])
    got = find_leaks(docs, spark.createDataFrame(items, ITEMS)).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == want
    assert all(r["similarity"] == 1 for r in got if r["doc_id"] < 20)


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], ITEMS)
    assert find_leaks(make_docs(["a b c d"]), none).count() == 0
    assert find_leaks(make_docs([]), spark.createDataFrame([(1, "a b c d")], ITEMS)).count() == 0
