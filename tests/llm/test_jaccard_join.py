import random
import re

import numpy as np
import pytest

from dropwise.llm import jaccard_join
from dropwise.llm.jaccard_join import similar_groups
from dropwise.llm.shingles import CHUNK_BYTES, batches_of_words, ngram_hashes


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _brute_force(rows):
    sets = {i: _shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return [(i, len(sets[i]), group[i]) for i in ids]


def test_word_hashes_follow_the_word_rule():
    texts = ["a b\tC\n", "", " ", "A  b c", "a\x1cb", "É é", "x" * (CHUNK_BYTES + 10) + " y", "c"]
    words = [[w.lower() if w.isascii() else w for w in re.findall(r"[^\x20\x09-\x0D]+", t)] for t in texts]
    names = {}
    for own, hashes in zip(words, batches_of_words([t.encode() for t in texts]), strict=True):
        assert len(own) == len(hashes)
        for word, value in zip(own, hashes.tolist()):
            assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)
    assert len(ngram_hashes(np.arange(3, dtype=np.uint64), 5)) == 1


@pytest.mark.parametrize("frequent", [1, 16])
def test_matches_brute_force(make_docs, monkeypatch, frequent):
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    rng = random.Random(frequent)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=40)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "ONE  two"), (6, "one two three four five"),
            (7, "One two three four five"), (8, "x " * 50), (9, "x " * 5)]
    for group in range(12):
        words = rng.choices(vocabulary, k=rng.randint(20, 120)) + passage * (group % 3)
        for _ in range(rng.randint(2, 9)):
            for _ in range(rng.randint(0, 3)):
                words = list(words)
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((10 + len(rows) * 7 % 1000, " ".join(words)))
    docs = make_docs(rows, ["1 as id", "2 as set_id", "3 as n"])
    assert sorted(map(tuple, similar_groups(docs).collect())) == sorted(_brute_force(rows))


def test_near_copies_of_sample_texts(make_docs, sample_texts):
    rows = list(enumerate(sample_texts))
    assert sorted(map(tuple, similar_groups(make_docs(rows)).collect())) == _brute_force(rows)


def test_empty_table(make_docs):
    assert similar_groups(make_docs([])).count() == 0


def test_no_list_is_gathered_in_one_python_group(make_docs, monkeypatch):
    plans, store = [], jaccard_join.write_table

    def noted(df, label):
        plans.append(df._jdf.queryExecution().toString())
        return store(df, label)

    monkeypatch.setattr(jaccard_join, "write_table", noted)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(40)]
    assert {r["component_id"] for r in similar_groups(make_docs(rows)).collect()} == {0}
    assert plans and not any("FlatMapGroups" in plan for plan in plans)
