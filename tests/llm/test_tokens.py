import zlib

import numpy as np
import pytest

from dropwise.llm import token_store
from dropwise.llm.packing import best_fit_decreasing, complete_bins, pack_documents
from dropwise.llm.word_tokens import text_encoder

ODD_TEXTS = [None, "", " ", "\n\n", "word", "a b c\x1cd\x85e", "<|endoftext|> and <|ENDOFTEXT|>x<|endoftext|>",
             "été it's we'll 'S", "ΟΔΥΣΣΕΥΣ İstanbul ﬁne", "!!!...??? 123456", "\U0001f600 ́x", "z" * 9000]


def _direct(tokenizer, texts):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer).encode
    return [encode(t or "", add_special_tokens=False).ids for t in texts]


def test_cached_words_give_the_ids_of_whole_texts(tokenizer, sample_texts):
    texts = ODD_TEXTS + sample_texts
    got = [np.frombuffer(b, "<u4").tolist() for b in text_encoder(tokenizer).encode(texts)]
    assert got == _direct(tokenizer, texts)


@pytest.mark.parametrize("n, kinds", [(1, 1), (5, 5), (255, 1), (300_000, 1), (700_003, 40_000), (1_048_576, 3)])
def test_block_round_trip_and_parts(n, kinds):
    ids = (np.random.default_rng(n).pareto(0.7, n) * 3).astype(np.int64) % kinds
    table = token_store.frequency_table(ids)
    block = token_store.encode_block(ids, *table)
    decoder = token_store.BlockDecoder(*table)
    assert (decoder.decode(block) == ids).all()
    lanes, parts = token_store.HEADER.unpack_from(block)[1:3]
    step = lanes * token_store.CHECKPOINT_STEPS
    assert parts == -(-n // step)
    assert (decoder.part(block, parts - 1) == ids[(parts - 1) * step:]).all()


def test_damaged_block_is_noticed():
    ids = np.arange(5000) % 70
    table = token_store.frequency_table(ids)
    block = bytearray(token_store.encode_block(ids, *table))
    block[-5] ^= 1
    with pytest.raises(ValueError):
        token_store.BlockDecoder(*table).decode(bytes(block))


def test_store_keeps_all_ids_in_document_order(spark, make_docs, tokenizer, sample_texts, tmp_path, monkeypatch):
    texts = ODD_TEXTS + sample_texts
    rows = [(1000 - 3 * i, t) for i, t in enumerate(texts)]
    path = str(tmp_path / "store")
    token_store.write_tokens(make_docs(rows, ["1 as id", "2 as shard"]), path, tokenizer, end_id=1)
    want, start = [], 0
    for i, ids in sorted(zip([r[0] for r in rows], _direct(tokenizer, texts))):
        raw = np.array([*ids, 1], "<u4").tobytes()
        want.append((i, start, len(ids) + 1, zlib.crc32(raw)))
        start += len(ids) + 1
    assert sorted(map(tuple, token_store.token_checksums(spark, path).collect())) == want
    whole = {r["doc_id"]: r["ids"] for r in token_store.read_tokens(spark, path).collect()}
    assert all(zlib.crc32(whole[i]) == crc for i, _, _, crc in want)


def test_empty_store(spark, make_docs, tokenizer, tmp_path):
    path = str(tmp_path / "store")
    token_store.write_tokens(make_docs([]), path, tokenizer, end_id=1)
    assert token_store.token_checksums(spark, path).count() == 0


def _fewest(pieces, capacity):
    """Brute force: fewest bins by trying every bin for each piece."""
    best = len(pieces)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(pieces):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= pieces[i]:
                rest = list(rooms)
                rest[rest.index(room)] -= pieces[i]
                place(i + 1, rest)
        place(i + 1, [*rooms, capacity - pieces[i]])

    place(0, [])
    return best


def _check(patterns, counts, capacity):
    left = dict.fromkeys(counts, 0)
    for lengths, times in patterns:
        assert sum(lengths) <= capacity and times > 0
        for n in lengths:
            left[n] += times
    assert left == counts
    return sum(times for _, times in patterns)


def test_bin_completion_finds_the_optimum_of_small_cases():
    rng = np.random.default_rng(5)
    better = 0
    for _ in range(60):
        pieces = sorted(map(int, rng.integers(8, 60, 9)), reverse=True)
        counts = {n: pieces.count(n) for n in pieces}
        used = _check(complete_bins(counts, 100), counts, 100)
        assert used == _fewest(pieces, 100)
        better += used < _check(best_fit_decreasing(counts, 100), counts, 100)
    assert better


def test_packed_pieces_fill_sequences_without_gaps(make_docs, tokenizer, sample_texts):
    texts = ODD_TEXTS + sample_texts + ["the same text"] * 50
    rows = [*enumerate(texts), (5, texts[5])]
    packed = pack_documents(make_docs(rows, ["1 as rank", "2 as length", "3 as id"]), tokenizer, 0, 512).toPandas()
    for i, ids in enumerate(_direct(tokenizer, texts)):
        own = packed[packed["doc_id"] == i].sort_values(["piece"])
        if i != 5:
            assert own["length"].sum() == len(ids) + 1 and (own["length"][:-1] == 512).all()
            assert own["start"].tolist() == [512 * k for k in range(len(own))]
            raw = np.array([*ids, 0], "<u4").tobytes()
            assert own["ids_crc32"].tolist() == [zlib.crc32(raw[a:a + 2048]) for a in range(0, len(raw), 2048)]
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        ends = own["length"].cumsum()
        assert (own["offset"] == ends - own["length"]).all() and ends.iloc[-1] <= 512
    assert packed["sequence_id"].nunique() <= 1.01 * packed["length"].sum() / 512
    assert pack_documents(make_docs([]), tokenizer, 0).count() == 0
