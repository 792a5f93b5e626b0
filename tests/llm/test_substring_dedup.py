import random
import re

import pytest

from dropwise.llm import substring_dedup
from dropwise.llm.substring_dedup import remove_repeated_passages


def _brute_force(rows, size):
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for start in range(len(words) - size + 1):
            window = tuple(words[start:start + size])
            if window in seen:
                gone |= set(range(start, start + size))
            seen.add(window)
        out.append((i, len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)))
    return sorted(out, key=str)


def _edited(rng, words):
    words = list(words)
    for _ in range(rng.randrange(4)):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("chars", [1 << 23, 3000])
def test_matches_brute_force(make_docs, monkeypatch, chars):
    monkeypatch.setattr(substring_dedup, "BLOCK_CHARS", chars)
    rng = random.Random(5)
    passage = [f"w{rng.randrange(500)}" for _ in range(300)]
    texts = [None, "", " \n ", "one", " ".join(passage[:19]), " ".join(passage[:20]), "\t\n".join(passage[:20]),
             "a " * 500, "a " * 19, "Caps " * 30, "caps " * 30, "x\xa0y\x85 " * 25, " ".join(passage) * 3]
    texts += [_edited(rng, passage) for _ in range(40)]
    texts += [" ".join(f"n{rng.random()}" for _ in range(30)) + " " + " ".join(passage[a:a + 50]) + f" end{a}"
              for a in range(0, 250, 7)]
    texts += [" ".join(rng.choice("ab") for _ in range(200)) for _ in range(5)]
    rows = [(3 * i % 101, t) for i, t in enumerate(texts)] + [(None, texts[20]), (1 << 60, texts[21])]
    docs = make_docs(rows, ["1 as id", "2 as block", "'x' as words"])
    assert sorted(map(tuple, remove_repeated_passages(docs).collect()), key=str) == _brute_force(rows, 20)


def test_repeated_ids_keep_one_copy(make_docs):
    text = " ".join(f"w{i}" for i in range(40))
    found = remove_repeated_passages(make_docs([(1, text), (1, text), (2, text)])).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in found) in ([(1, 0), (1, 40), (2, 40)],)


def test_empty_and_short_tables(make_docs):
    assert remove_repeated_passages(make_docs([]).limit(0)).count() == 0
    assert [tuple(r) for r in remove_repeated_passages(make_docs(["a b"])).collect()] == [(0, 2, 0, "a b")]


def test_samples_match_brute_force(make_docs, sample_texts):
    rows = list(enumerate(sample_texts))
    assert sorted(map(tuple, remove_repeated_passages(make_docs(rows)).collect()), key=str) == _brute_force(rows, 20)
