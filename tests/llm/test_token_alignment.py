import hashlib
import os
from collections import Counter

import pytest

from dropwise.llm.token_alignment import ByteTokens, PieceTokens, align_tokens

ODD_TEXTS = [None, "", " ", "\n", "a", "  two  spaces ", "tab\tand\r\nline\r\n\r\n\r\n", "\n\n\nlines\n\nmore\n \n x ",
             "<|endoftext|> <s> </s> <0x0A> [PAD]", "▁ block", "café naïve \U0001F600\U0001F468‍\U0001F469",
             "wide　space hard  thin  x", "\x00\x1c\x1f \x85 end", "é ́ combining", "it's we'll 1234567",
             ";\r );\r {\r }", "x" * 5000 + " " * 300 + "y", "the the the the", "trailing \n", "\tlead", "a\n\tb\n\t\tc"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _whole_text(text, paths, tokenizers):
    """Tokens of a whole text as (id, start, end) of both sides, or None."""
    if not text:
        return None
    (a, b), raw = tokenizers, (" " + text).encode()
    sides = []
    for tokens, ids in ((a, a._tokenizer.encode(" " + text, add_special_tokens=False).ids),
                        (b, b._tokenizer.encode(text))):
        at, side = 0, []
        for i in ids:
            side.append((i, at, at + len(tokens.token_bytes[i])))
            at = side[-1][2]
        if b"".join(tokens.token_bytes[i] for i in ids) != raw:
            return None
        sides.append(side)
    return sides


def _brute_force(rows, paths):
    tokenizers = ByteTokens(paths[0]), PieceTokens(paths[1])
    found = [(i, _whole_text(t, paths, tokenizers)) for i, t in rows]
    links = {n: [(x[0], y[0]) for x in s[0] for y in s[1] if x[1] < y[2] and y[1] < x[2]] if len(s[0]) < 3000 else None
             for n, (_, s) in enumerate(found) if s}
    counts = Counter(link for own in links.values() for link in own)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    out = []
    for n, (i, sides) in enumerate(found):
        if not sides:
            out.append((i, 0, 0, 0, 0, 0, 0, ""))
            continue
        ends = sorted({x[2] for x in sides[0]} & {y[2] for y in sides[1]})
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(x[0]) for x in side if start < x[2] <= end) for side in sides))
            start = end
        out.append((i, len(sides[0]), len(sides[1]), len(groups), len(links[n]),
                    sum(counts[p] == best[p[1]] for p in links[n]), sum(counts[p] for p in links[n]),
                    hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return out


def test_matches_whole_texts(make_docs, sample_texts, paths):
    texts = ODD_TEXTS + [t for t in sample_texts if len(t or "") < 1500][:60]
    rows = [*enumerate(texts), (3, "a"), (3, "a"), (None, "the a")]
    docs = make_docs(rows, ["1 as id", "2 as block", "'x' as pairs"])
    got = sorted(map(tuple, align_tokens(docs, *paths).collect()), key=str)
    assert got == sorted(_brute_force(rows, paths), key=str)


def test_empty_table(make_docs, paths):
    assert align_tokens(make_docs([]).limit(0), *paths).count() == 0
    assert [tuple(r)[1:] for r in align_tokens(make_docs([None]), *paths).collect()] == [(0, 0, 0, 0, 0, 0, "")]
