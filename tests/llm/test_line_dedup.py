import random

import pytest
from pyspark.sql import functions as F

from dropwise.llm.line_dedup import MAX_EDITS, MIN_CHARS, dedup_lines, line_keys, shares_pieces, within_edits


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars) + 1)
        chars[at:at + rng.randint(0, 1)] = rng.choices("abcé", k=rng.randint(0, 1))
    return "".join(chars)


def test_distance_and_keys_equal_brute_force(spark):
    rng = random.Random(11)
    pairs = []
    for _ in range(600):
        a = "".join(rng.choices("abcé", k=rng.randint(8, 30)))
        pairs.append((a, _edited(rng, a, rng.randint(0, 5))))
    pairs += [("", ""), ("", "ab"), ("abc", ""), ("a" * 3000, "a" * 3002)]
    df = spark.createDataFrame(pairs, "a string, b string").select(
        "*", F.split("a", "").alias("x"), F.split("b", "").alias("y")).cache()
    rows = df.select("a", "b", within_edits(F.when(F.col("a") == "", F.array().cast("array<string>")).otherwise(F.col("x")),
                                            F.when(F.col("b") == "", F.array().cast("array<string>")).otherwise(F.col("y"))).alias("near"),
                     shares_pieces(F.col("a"), F.col("b")).alias("likely")).collect()
    df.unpersist()
    texts = sorted({text for pair in pairs for text in pair})
    keys = line_keys(spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")).collect()
    indexed, probed = {text: set() for text in texts}, {text: set() for text in texts}
    for k in keys:
        (indexed if k["indexed"] else probed)[texts[k["line_id"]]].add(k["key"])
    for r in rows:
        near = abs(len(r["a"]) - len(r["b"])) <= MAX_EDITS and _distance(r["a"], r["b"]) <= MAX_EDITS
        assert r["near"] == near, (r["a"], r["b"])
        if near and min(len(r["a"]), len(r["b"])) > MAX_EDITS:
            assert r["likely"]
            assert indexed[r["a"]] & probed[r["b"]] or indexed[r["b"]] & probed[r["a"]]


def _may_go(line):
    return len(line) >= MIN_CHARS or sum(any(map(str.isalpha, word)) for word in line.split()) > 1


def _brute_force(rows):
    seen, out = [], {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        for line in dict.fromkeys((text or "").split("\n")):
            if _may_go(line) and line not in [s for _, s in seen]:
                seen.append((i, line))
    gone = {b for i, (_, b) in enumerate(seen) for _, a in seen[:i] if min(len(a), len(b)) >= MIN_CHARS
            and abs(len(a) - len(b)) <= MAX_EDITS and _distance(a, b) <= MAX_EDITS}
    first = {line: i for i, line in seen}
    for i, text in rows:
        kept, used = [], set()
        for line in (text or "").split("\n"):
            if not _may_go(line) or (line not in gone and first[line] == i and line not in used):
                kept.append(line)
            used.add(line)
        out[i] = None if text is None else "\n".join(kept)
    return out


@pytest.mark.parametrize("hot", [0, 3, 10_000])
def test_texts_equal_brute_force(make_docs, monkeypatch, hot):
    from dropwise.llm import line_dedup
    monkeypatch.setattr(line_dedup, "HOT_LINES", hot)
    rng = random.Random(hot)
    base = ["".join(rng.choices("abcdefgh ", k=rng.randint(15, 60))) for _ in range(25)]
    rows = []
    for i in range(60):
        lines = [_edited(rng, line, rng.choice([0, 0, 1, 2, 3, 4])) for line in rng.sample(base, 4)]
        rows.append((1000 - i, "\n".join([*lines, lines[0], "short", "Log in", ""])))
    rows += [(100 + i, "\n".join(_edited(rng, line, 1) for _ in range(3))) for i, line in enumerate(base)]
    rows += [(1, None), (2, ""), (3, "\n\n"), (4, "x" * 30_000), (5, "x" * 30_000 + "\nnew line of some length")]
    docs = make_docs(rows, ["1 as line", "2 as at", "3 as doc"])
    got = dedup_lines(docs)
    assert got.columns == [*docs.columns, "lines_dropped"]
    assert {r["doc_id"]: r["text"] for r in got.collect()} == _brute_force(rows)


def test_empty_table_and_null_ids(make_docs):
    assert dedup_lines(make_docs([])).count() == 0
    line = "a line of some length here"
    got = dedup_lines(make_docs([(None, line), (7, line), (8, line), (8, line)])).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got) == [(0, line), (7, line), (8, ""), (8, "")]


def test_short_lines_go_as_exact_repeats_only(make_docs):
    marks = "}\n1.\na)\n- \nMenu\n"
    rows = [(1, marks + "Read more\nLog in\n阅读更多"), (2, marks + "Read more\nLog on\n阅读更多\nLog on")]
    got = {r["doc_id"]: (r["text"], r["lines_dropped"]) for r in dedup_lines(make_docs(rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: (marks + "Log on", 3)}
