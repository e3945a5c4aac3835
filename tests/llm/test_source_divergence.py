import random
import re
from collections import Counter, defaultdict

from eventide.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least, top):
    """The same audit with whole tables in memory and Python's own integers."""
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ([x or "" for x in row] for row in rows):
        terms = TERM.findall(text.translate(LOWER))
        uses[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]

        def share(count, total):
            return 1 + 10**9 * (count + 2) // (total + 2 * len(kept))

        groups = {s: {t: c[t] for t in kept} for (own, s), c in uses.items() if own == lang}
        whole = {t: sum(g[t] for g in groups.values()) for t in kept}
        p = {s: {t: share(n, sum(g.values())) for t, n in g.items()} for s, g in groups.items()}
        q = {t: share(n, sum(whole.values())) for t, n in whole.items()}
        f = lambda x, y: (x - y) * (x - y) // (x + y)
        for s in groups:
            pairs = [(o, sum(f(p[s][t], p[o][t]) for t in kept)) for o in groups if o != s]
            terms = [(t, f(p[s][t], q[t])) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    """Made-up words, with nulls, a source without terms and a language without kept terms."""
    draw = random.Random(3)
    vocabulary = ["Aa", "bb", "É", "é", "漢字", "c", "dd", "x"] + [f"w{chr(97 + n)}" for n in range(20)]
    rows = [(draw.choice(["en", "fr", None]), draw.choice(["web", "news", "zz", None]), "1 ".join(draw.choices(vocabulary, k=draw.randint(0, 30))))
            for _ in range(150)] + [("en", "blank", None), ("en", "digits", "12 + 3"), ("tiny", "a", "once"), ("tiny", "b", ""), ("lone", "a", "x")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    expected = brute_force(rows, 10, 5)
    assert sorted(map(tuple, source_divergence.audit(docs, 10, 5).collect())) == expected
    monkeypatch.setattr(source_divergence, "POSTINGS", 30)
    monkeypatch.setattr(source_divergence, "SHARD_BYTES", 2000)
    monkeypatch.setattr(source_divergence, "CHUNK", 3)
    monkeypatch.setattr(source_divergence, "PIECE", 8)
    assert sorted(map(tuple, source_divergence.audit(docs, 10, 5).collect())) == expected


def test_shares_are_exact_for_counts_beyond_nine_billion():
    import numpy as np

    for count, total, kept in ((0, 0, 1), (10**13, 10**13, 3), (123_456_789_012, 9 * 10**14, 10**8)):
        assert source_divergence.shares(np.array([count]), total, kept)[0] == 1 + 10**9 * (count + 2) // (total + 2 * kept)


def test_other_columns_and_no_rows(spark, odd_docs, no_docs):
    assert {r.item for r in source_divergence.audit(odd_docs, 2).where("part = 'term'").collect()} == set()
    assert source_divergence.audit(no_docs).count() == 0
