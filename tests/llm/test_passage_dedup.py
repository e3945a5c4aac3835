import random
import re
import tracemalloc

import numpy as np
import pandas as pd

from eventide.llm import passage_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, size):
    """Kept words of each row, judged window by window."""
    texts = {(-2**63 if i is None else i, t): WORD.findall(t or "") for i, t in rows}
    first = {}
    for key in sorted(texts, key=lambda k: k[0]):
        for at in range(len(texts[key]) - size + 1):
            first.setdefault(tuple(texts[key][at:at + size]), (key, at))
    out = {}
    for key, words in texts.items():
        gone = {at + j for at in range(len(words) - size + 1) if first[tuple(words[at:at + size])] != (key, at) for j in range(size)}
        out[key] = (len(words), " ".join(w for j, w in enumerate(words) if j not in gone))
    return out


def check(spark, rows, size):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = passage_dedup.remove_repeats(docs, size).collect()
    assert len(found) == len(rows)
    expected = brute_force(rows, size)
    by_id = {(-2**63 if i is None else i): expected[(-2**63 if i is None else i, t)] for i, t in rows}
    for row in found:
        assert (row.n_words, row.text) == by_id[-2**63 if row.doc_id is None else row.doc_id], row.doc_id
        assert row.n_words - len(WORD.findall(row.text)) == sum(r.end - r.start for r in row.removed)


def test_equals_brute_force_on_texts_of_few_words(spark, monkeypatch):
    """Made-up texts over three words, so that windows repeat within and across documents."""
    monkeypatch.setattr(passage_dedup, "PIECE", 16)
    draw = random.Random(5)
    rows = [(n, " ".join(draw.choice("abc") for _ in range(draw.randint(0, 30)))) for n in range(-20, 60)]
    check(spark, [*rows, (None, rows[7][1]), (99, None), (98, " \t\n"), (97, "é  漢 字 \x0b a b c")], 4)


def test_small_blocks_and_buckets_give_the_same(spark, monkeypatch):
    draw = random.Random(6)
    words = [f"w{n}" for n in range(12)]
    passage = " ".join(words)
    rows = [(n, f"{draw.random()} {passage}\n{' '.join(draw.choices(words, k=9))} {passage if n % 3 else ''}") for n in range(40)]
    monkeypatch.setattr(passage_dedup, "BLOCK", 50)
    monkeypatch.setattr(passage_dedup, "BUCKET_BYTES", 500)
    check(spark, rows, 5)


def test_rows_given_twice_and_other_columns(spark, odd_docs, no_docs):
    found = passage_dedup.remove_repeats(odd_docs, 5).collect()
    assert len(found) == 8 and [r.n_words for r in found if r.doc_id == 1] == [12, 12]
    assert all(not r.removed for r in found if r.doc_id != 5)
    assert [r.text for r in found if r.doc_id == 5] == ["word"]
    assert passage_dedup.remove_repeats(no_docs).count() == 0


def test_compared_windows_need_little_memory():
    """Beside its input, a bucket takes at most 36 bytes a window at once."""
    draw, n = np.random.default_rng(3), 1_000_000
    rows = pd.DataFrame({"docs": [np.array([[1, 1]], np.int64).tobytes()], "counts": [np.array([n], np.uint32).tobytes()],
                         "places": [np.arange(n, dtype=np.uint32).tobytes()], "windows": [draw.integers(0, 2**64, n, np.uint64).tobytes()]})
    tracemalloc.start()
    assert len(passage_dedup.later_places(rows)) == 0
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 36 * n
