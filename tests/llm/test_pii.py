import hashlib
import random
import re

import pytest

from dropwise.llm import pii

# Every value in this file is made up for the test.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"


def _plain(text):
    found = [("email", *m.span()) for m in re.finditer(EMAIL, text)]
    found += [("ip", *m.span()) for m in re.finditer(IP, text) if all(int(p) < 256 for p in m[0].split("."))]
    return found


def test_addresses_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(["a", "@", ".", "1", "25", "_", "-", " ", "é", "b.c", "@x.y"], k=rng.randint(1, 25)))
        assert [s for s in pii.pattern_spans(text) if s[0] in ("email", "ip")] == _plain(text), text


@pytest.mark.parametrize("text, spans", [
    ("pay 4111 1111-1111 1111 now", "card:4:23"), ("4111 1111 1111 1112", ""), ("4111  1111 1111 1111", ""),
    ("+1 (212) 555-0123.", "phone:0:17"), ("+12 34", ""), ("++1 (212) 555-0123", "phone:1:18"),
    ("\U0001f600 a@b.co", "email:2:8"), ("1.2.3.256 1.2.3.4.5", "ip:10:17"), ("", ""), ("@", "")])
def test_patterns(text, spans):
    assert pii._written(pii.pattern_spans(text)) == spans


def test_long_runs_take_linear_time():
    for text in ("9" * 200_000, "a" * 200_000 + "@", "@" * 200_000, "+1" + " " * 200_000, "1." * 50_000):
        pii.find_spans([text], pii.default_model())


def test_model_finds_unseen_spellings_and_leaves_other_numbers():
    texts = ["please ring (555) 010-0142 tonight", "write bob.ray @ example.org soon", "from 203[.]0[.]113[.]9 again",
             "In 1987 some 450 people came", "order 4845168114407329 is late", "Version 3.1.4, page 17"]
    added = [pii._written(extra) for _, extra in pii.find_spans(texts, pii.default_model())]
    assert added == ["phone:12:26", "email:6:27", "ip:5:22", "", "", ""]


def test_long_lists_are_searched_whole(monkeypatch):
    monkeypatch.setattr(pii, "FEATURE_TOKENS", 100)
    entry = "please ring (555) 010-0142 tonight, "
    for lead in range(12):
        text = "so " * lead + entry * 60
        [(_, extra)] = pii.find_spans([text], pii.default_model())
        assert [text[a:b] for _, a, b in extra] == ["(555) 010-0142"] * 60


def test_islands_end_at_white_space():
    text = "one " * 20 + "x" * 50 + " bob @ " + "y" * 50 + " two" * 20 + " 7"
    assert [text[a:b].strip() for a, b in pii._islands(text)] == [
        "x" * 50 + " bob @ " + "y" * 50, "two two two two two two two two 7"]


def test_model_adds_nothing_to_texts_without_personal_data(sample_texts):
    found = pii.find_spans(sample_texts, pii.default_model())
    assert sum(bool(base) for base, _ in found) > 10
    assert sum(bool(extra) for _, extra in found) <= 0.01 * len(found)


def test_documents(make_docs):
    rows = [(5, None), (6, ""), (7, "x a@b.co 1.2.3.4 +1 (212) 555-0123 " + "y" * 50_000)]
    got = {r["doc_id"]: r for r in pii.find_personal_data(make_docs(rows, ["1 as id", "2 as spans"])).collect()}
    spans = "email:2:8,ip:9:16,phone:17:34"
    assert (got[7]["n_email"], got[7]["n_ip"], got[7]["n_card"], got[7]["n_phone"]) == (1, 1, 0, 1)
    assert got[7]["spans"] == spans and got[7]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
    assert got[5]["spans"] == got[6]["spans"] == "" and got[5]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert pii.find_personal_data(make_docs([])).count() == 0
