import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest

from dropwise.llm.exact_dedup import exact_duplicates, rice_decode, rice_encode


@pytest.mark.parametrize("values", [[], [0], [5], [1, 2, 3, 4], [7, 10**6, 2**47], list(range(0, 10**6, 997))])
def test_rice_code_round_trip(values):
    k, data = rice_encode(np.array(values, np.int64))
    assert rice_decode(len(values), k, data).tolist() == values


def _brute_force(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    return sorted((i, min(ids), len(ids), i == min(ids), hashlib.sha256(body.encode()).hexdigest())
                  for body, ids in groups.items() for i in ids)


def test_matches_brute_force(make_docs):
    rows = [(9, "a  b"), (3, "a b"), (4, "a\t\r\nb"), (5, " a b"), (6, "  a b"), (7, None), (8, ""), (10, " "),
            (11, "a b"), (12, "x" * 200_000), (13, "x" * 200_000), (14, "x" * 199_999), (15, "a b "), (15, "a b ")]
    rows += [(100 + i, f"copy {i % 7}") for i in range(60)]
    docs = make_docs(rows, ["1 as id", "2 as digest", "3 as sender", "4 as body"])
    assert sorted(map(tuple, exact_duplicates(docs).collect())) == _brute_force(rows)


def test_empty_table_and_null_ids(make_docs):
    assert exact_duplicates(make_docs([]).limit(0)).count() == 0
    got = {r["text_sha256"]: r for r in exact_duplicates(make_docs([(None, "a"), (None, "b"), (2, "b")])).collect()
           if r["doc_id"] is None}
    alone, follower = got[hashlib.sha256(b"a").hexdigest()], got[hashlib.sha256(b"b").hexdigest()]
    assert alone["kept"] and alone["keep_id"] is None
    assert not follower["kept"] and follower["keep_id"] == 2


def test_matches_sql(spark):
    import duckdb

    from dropwise.llm.queries import EXACT_DUPLICATE_DOCUMENTS_SQL, exact_duplicate_documents

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    con = duckdb.connect()
    con.execute(f"create view documents as select * from '{folder}/documents.parquet'")
    want = con.execute(EXACT_DUPLICATE_DOCUMENTS_SQL).fetchall()
    assert sorted(map(tuple, exact_duplicate_documents(spark, folder).collect())) == sorted(want)
