"""Find personal data: fixed patterns, and a conditional random field for other spellings.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers
in their usual forms.  A linear-chain conditional random field, trained on a small
table of labelled sentences, adds forms that the patterns do not know, such as
``(555) 010-0199`` or ``192[.]0[.]2[.]14``.  It sees word shapes, not words, so it
works for any language.  All its finds hold a digit or an at-sign, so only the
surroundings of such characters are decoded, each as a whole, in batches of one
step per token.
Finds of a kind that has a check (length, Luhn sum, range) must pass it.

A null or empty text has no personal data.  Rows repeated under one id are
judged one by one.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.llm.pii_examples import EXAMPLES

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match that starts within a run of digits would have started with the run.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

SIGN = re.compile(r"[0-9@]")
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\S")
# Characters around a digit or at-sign that are decoded with it.
CONTEXT = 32
SPACE = re.compile(r"\s")
# Tokens decoded together, padding included, unless a single island has more.
MAX_TOKENS = 500_000
# Tokens whose features are held at once.
FEATURE_TOKENS = 10_000


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """The check that a find of this kind must pass."""
    if kind == "card":
        digits = _digits(text)
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 9 <= len(_digits(text)) <= 15
    if kind == "ip":
        parts = re.findall(r"[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)
    return "@" in text


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``EMAIL``, found from their at-signs, as most words are no address."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        found = EMAIL.match(text, start) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield found.span()
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Finds of the fixed patterns, by kind and then by place."""
    found = [("email", *span) for span in _emails(text)]
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return found


def _shape(token: str) -> str:
    if token[0].isdigit():
        return f"d{min(len(token), 6)}"
    if token[0].isalpha():
        return ("X" if token.isupper() else "Xx" if token[0].isupper() else "x") + str(min(len(token), 4))
    return token


def features(tokens: list[tuple[str, bool]]) -> list[list[str]]:
    """Shapes of each token and its neighbours; a token is a text and whether a space precedes it."""
    shapes = ["<", "<", *(_shape(t) for t, _ in tokens), ">", ">"]
    gaps = ["", "", *("_" * gap for _, gap in tokens), "", "", ""]
    return [[f"0{shapes[i]}", f"-{shapes[i - 1]}{gaps[i]}", f"+{gaps[i + 1]}{shapes[i + 1]}",
             f"-0{shapes[i - 1]}{gaps[i]}{shapes[i]}", f"0+{shapes[i]}{gaps[i + 1]}{shapes[i + 1]}",
             f"=-{shapes[i - 2]} {shapes[i - 1]}", f"=+{shapes[i + 1]} {shapes[i + 2]}"]
            for i in range(2, len(tokens) + 2)]


def _tokens(text: str, start: int = 0, end: int | None = None) -> list[re.Match]:
    return list(TOKEN.finditer(text, start, len(text) if end is None else end))


def _with_gaps(found: list[re.Match]) -> list[tuple[str, bool]]:
    return [(m[0], i > 0 and found[i - 1].end() < m.start()) for i, m in enumerate(found)]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class ChainModel:
    """Linear-chain conditional random field with one weight per feature and label."""

    def __init__(self, feature_ids: dict[str, int], weights: np.ndarray, moves: np.ndarray):
        self.feature_ids, self.weights, self.moves = feature_ids, weights, moves

    def padded(self, sequences: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        """Feature ids by sequence, step and feature; and which steps exist.  The last id has no weight."""
        none = len(self.feature_ids)
        steps = max(map(len, sequences))
        ids = np.full((len(sequences), steps, 7), none)
        for i, own in enumerate(sequences):
            ids[i, :len(own)] = [[self.feature_ids.get(f, none) for f in step] for step in own]
        return ids, np.arange(steps) < np.array([len(s) for s in sequences])[:, None]

    def scores(self, tokens: list[tuple[str, bool]]) -> np.ndarray:
        """Score of each label for each token, from a bounded number of features at a time."""
        none, out = len(self.feature_ids), np.empty((len(tokens), len(self.moves)))
        for a in range(0, len(tokens), FEATURE_TOKENS):
            # Features reach two tokens to each side.
            lead, b = min(a, 2), min(a + FEATURE_TOKENS, len(tokens))
            own = features(tokens[a - lead:b + 2])[lead:lead + b - a]
            out[a:b] = self.weights[[[self.feature_ids.get(f, none) for f in step] for step in own]].sum(axis=1)
        return out

    def decode(self, sequences: list[list[tuple[str, bool]]]) -> list[np.ndarray]:
        """Best labels of each sequence of tokens (Viterbi), one step of all sequences at a time."""
        sizes = np.array([len(s) for s in sequences])
        scores = np.zeros((sizes.max(), len(sequences), len(self.moves)))
        for i, own in enumerate(sequences):
            scores[:len(own), i] = self.scores(own)
        best, back = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + self.moves
            back[t] = ways.argmax(axis=1)
            # Past its end, a sequence keeps its labels and score.
            real = t < sizes
            back[t, ~real] = np.arange(len(self.moves))
            best = np.where(real[:, None], ways.max(axis=1) + scores[t], best)
        path, each = np.empty(scores.shape[:2], np.int8), np.arange(len(sequences))
        path[-1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            path[t - 1] = back[t, each, path[t]]
        return [path[:n, i] for i, n in enumerate(sizes)]


def train(examples: tuple[str, ...] = EXAMPLES, rounds: int = 200, shrink: float = 0.02) -> ChainModel:
    """Fit a model to marked sentences by gradient steps on their likelihood."""
    sequences, targets = [], []
    for marked in examples:
        text, labels = "", []
        for kind, inside, plain in re.findall(r"\{(\w+)\|([^}]*)\}|([^{]+)", marked):
            text += inside or plain
            labels += [KINDS.index(kind) + 1 if kind else 0] * len(inside or plain)
        found = _tokens(text)
        sequences.append(features(_with_gaps(found)))
        targets.append([labels[m.start()] for m in found])
    names = sorted({f for s in sequences for step in s for f in step})
    n = len(KINDS) + 1
    model = ChainModel({f: i for i, f in enumerate(names)}, np.zeros((len(names) + 1, n)), np.zeros((n, n)))
    ids, real = model.padded(sequences)
    steps = real.shape[1]
    wanted = np.zeros((*real.shape, n))
    for i, own in enumerate(targets):
        wanted[i, np.arange(len(own)), own] = 1
    wanted_moves = np.einsum("ita,itb->ab", wanted[:, :-1], wanted[:, 1:])
    sums = [np.full_like(model.weights, 1e-6), np.full_like(model.moves, 1e-6)]
    for _ in range(rounds):
        scores = model.weights[ids].sum(axis=2)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, steps):
            step = _log_sum(ahead[:, t - 1, :, None] + model.moves, 1) + scores[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(steps - 2, -1, -1):
            step = _log_sum(model.moves + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        chance = np.exp(ahead + behind - total) * real[:, :, None]
        pairs = np.exp(ahead[:, :-1, :, None] + model.moves + (scores + behind)[:, 1:, None] - total[..., None])
        gradients = [np.zeros_like(model.weights), wanted_moves - (pairs * real[:, 1:, None, None]).sum(axis=(0, 1))]
        np.add.at(gradients[0], ids, (wanted - chance)[:, :, None])
        for value, gradient, seen in zip((model.weights, model.moves), gradients, sums):
            gradient -= shrink * value
            seen += gradient ** 2
            value += 0.3 * gradient / np.sqrt(seen)
        model.weights[-1] = 0
    return model


@lru_cache(maxsize=1)
def default_model() -> ChainModel:
    """The model of the built-in examples, trained once per process."""
    return train()


def _islands(text: str) -> Iterator[tuple[int, int]]:
    """Ranges around digits and at-signs, merged where they meet and widened to whole words."""
    start, end = 0, -1
    for sign in SIGN.finditer(text):
        near, far = max(0, sign.start() - CONTEXT), sign.start() + CONTEXT
        if near > end:
            if end >= 0:
                yield start, end
            # An island ends at a white space, so this never runs into the one before.
            start = near
            while start and not text[start - 1].isspace():
                start -= 1
        if far > end:
            space = SPACE.search(text, far)
            end = space.start() if space else len(text)
    if end >= 0:
        yield start, end


def _batches(waiting: list[tuple[int, list[re.Match]]]) -> Iterator[list[tuple[int, list[re.Match]]]]:
    """Islands, sorted by length, in groups of at most ``MAX_TOKENS`` with padding."""
    start = 0
    for i, (_, found) in enumerate(waiting):
        if i > start and (i + 1 - start) * len(found) > MAX_TOKENS:
            yield waiting[start:i]
            start = i
    if waiting:
        yield waiting[start:]


def model_spans(texts: list[str], model: ChainModel) -> list[list[Span]]:
    """Valid finds of the model in each text."""
    waiting = [(i, _tokens(text, start, end)) for i, text in enumerate(texts) for start, end in _islands(text)]
    out: list[list[Span]] = [[] for _ in texts]
    # Islands of like length waste no steps on each other.
    waiting.sort(key=lambda w: len(w[1]))
    for part in _batches(waiting):
        for (i, found), labels in zip(part, model.decode([_with_gaps(f) for _, f in part])):
            edges = np.flatnonzero(np.diff(labels, prepend=0, append=0))
            for first, last in zip(edges, edges[1:]):
                if labels[first]:
                    kind, start, end = KINDS[labels[first] - 1], found[first].start(), found[last - 1].end()
                    if is_valid(kind, texts[i][start:end]):
                        out[i].append((kind, start, end))
    return out


def _written(spans: list[Span]) -> str:
    ordered = sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def find_spans(texts: list[str], model: ChainModel) -> list[tuple[list[Span], list[Span]]]:
    """Pattern finds of each text, and the model's finds that touch none of them."""
    some = [i for i, text in enumerate(texts) if SIGN.search(text)]
    out: list[tuple[list[Span], list[Span]]] = [([], [])] * len(texts)
    for i, extra in zip(some, model_spans([texts[i] for i in some], model)):
        base = pattern_spans(texts[i])
        out[i] = base, [s for s in extra if all(s[2] <= start or end <= s[1] for _, start, end in base)]
    return out


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: pattern finds by kind, their SHA-256, and ``spans`` with the model's finds too.

    Spans read ``kind:start:end`` in code points, the end exclusive.
    """
    shared = docs.sparkSession.sparkContext.broadcast(default_model())

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for base, extra in find_spans(pdf["text"].tolist(), shared.value):
                kinds = [s[0] for s in base]
                rows.append((*(kinds.count(k) for k in KINDS), hashlib.sha256(_written(base).encode()).hexdigest(),
                             _written(base + extra), len(extra)))
            out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"])
            out.insert(0, "id", pdf["id"].array)
            yield out

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return rows.mapInPandas(find, f"id {rows.schema['id'].dataType.simpleString()}, {counts}, "
                                  "base_sha256 string, spans string, n_added long").withColumnRenamed("id", id_col)
