"""Token ids of whole texts, with a cache of words.

Vocabularies that drop white space encode each word by itself, so the ids of a
text are the ids of its words.  Most words of a corpus recur: looking them up is
several times faster than encoding them again.  A tokenizer for which this does
not hold is recognised by a few probes and then encodes whole texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

PROBES = ("Several plain words, then 12 numbers.", "it's  a\n\ntest\n of gaps", "Été İ ΣΣ é")
# Words of one generation of the cache; about 75 MB.  Two are kept.
MAX_WORDS = 300_000
ID_BYTES = 4


# Texts whose new words are encoded together, and words in one call.
TEXTS = 256
WORDS = 500
# What the last token of a word ends with in such vocabularies.
WORD_END = "</w>"


def _words(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


def _tokens_that_end(word: str) -> int:
    """How many tokens of a plain word end one: 1, or 2 with a full stop or comma; else 0."""
    return 1 if word.isalpha() else 2 if word[-1:] in (".", ",") and word[:-1].isalpha() else 0


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_path: str):
        # Tasks already use all cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._cache: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._by_word = all(self._encode([p])[0] == b"".join(self._encode(_words(p))) for p in PROBES)

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, words: list[str]) -> None:
        """Cache new words.  Plain ones are encoded as one text, which is cut at the ends of words."""
        plain, rest = [], []
        for word in words:
            n = _tokens_that_end(word)
            plain.append((word, n)) if n else rest.append(word)
        for a in range(0, len(plain), WORDS):
            own, counts = zip(*plain[a:a + WORDS])
            ids = self._encode([" ".join(own)])[0]
            ends = np.flatnonzero(self._ends[np.frombuffer(ids, "<u4")]) + 1
            if len(ends) != sum(counts):
                rest += own
                continue
            cuts = [0, *(ends[np.cumsum(counts) - 1] * ID_BYTES).tolist()]
            self._cache.update((w, ids[x:y]) for w, x, y in zip(own, cuts, cuts[1:]))
        self._cache.update(zip(rest, self._encode(rest)))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text; null counts as empty."""
        for a in range(0, len(texts), TEXTS):
            if not self._by_word:
                yield from self._encode([t or "" for t in texts[a:a + TEXTS]])
                continue
            if len(self._cache) > MAX_WORDS:
                # Words that are still in use return from the older generation.
                self._cache, self._older = {}, self._cache
            parts = [_words(t or "") for t in texts[a:a + TEXTS]]
            new = set().union(*parts).difference(self._cache)
            self._cache.update((w, self._older[w]) for w in new if w in self._older)
            self._learn([w for w in new if w not in self._older])
            for words in parts:
                yield b"".join(map(self._cache.__getitem__, words))


@lru_cache(maxsize=2)
def text_encoder(tokenizer_path: str) -> TextEncoder:
    """One encoder per Python worker, kept for its next tasks."""
    return TextEncoder(tokenizer_path)
