"""Chat turns and their faults here are made up for the tests."""

import hashlib
import itertools
import random
import re

from eventide.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")


def brute_force(rows):
    """(cost, audit, repaired turns) by trying every sequence of edits; rows are (role, text) in order."""
    fates, seen = [], set()
    for role, text in rows:
        said = (text or "").strip(" \t\n\x0b\f\r")
        gone = not said or (role, text) in seen
        seen.add((role, text))
        extra = 0 if said[-1:] in tuple(".!?") else 1
        fates.append([("D", 3, None)] + ([] if gone else [("K", extra, (role, text)), *(("R", 2 + extra, (r, text)) for r in ("user", "assistant"))]))
    extras = [[("I", 2, (r, "")) for r in rs] for n in range(3) for rs in itertools.product(("user", "assistant"), repeat=n)]
    best = None

    def walk(at, cost, audit, turns):
        nonlocal best
        if best and cost > best[0]:
            return
        for inserted in extras:
            now, letters, made = cost + 2 * len(inserted), audit + "I" * len(inserted), turns + [i[2] for i in inserted]
            if at == len(rows):
                if SOUND.fullmatch("".join((r or " ")[:1] for r, _ in made)) and (best is None or (now, letters) < best[:2]):
                    best = now, letters, made
            else:
                for letter, price, turn in fates[at]:
                    walk(at + 1, now + price, letters + letter, made + [turn] * (turn is not None))

    walk(0, 0, "", [])
    return best


def test_equals_brute_force(spark, monkeypatch):
    draw = random.Random(2)
    texts = ["Yes.", "No", "Why?", "", " \n", None, "cut off  "]
    rows = [(n, t, draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), draw.choice(texts) if draw.random() < .6 else f"{t}{n}.")
            for n in range(60) for t in range(draw.randint(1, 4))]
    rows += [(None, None, "user", "Hello."), (None, 1, "assistant", "Hi!")]
    order = lambda r: [(v is not None, v or "") for v in r[2:]]
    convs = {k: [r[2:] for r in sorted(g, key=lambda r: (r[1] is not None, r[1] or 0, order(r)))] for k, g in itertools.groupby(rows, key=lambda r: r[0])}
    expected = {k: brute_force(c) for k, c in convs.items()}
    table = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, segment string")
    for size in (256, 2):
        monkeypatch.setattr(repair, "SEGMENT", size)
        report, turns = repair.repair(table)
        found = {r.conv_id: (r.cost, r.audit) for r in report.collect()}
        assert found == {k: e[:2] for k, e in expected.items()}
        said = {k: [(r.role, r.text) for r in sorted(g, key=lambda r: r.place)]
                for k, g in itertools.groupby(sorted(turns.collect(), key=lambda r: (r.conv_id is not None, r.conv_id)), key=lambda r: r.conv_id)}
        assert said == {k: e[2] for k, e in expected.items() if e[2]}
        digests = {r.conv_id: r.sha256 for r in repair.digests(turns).collect()}
        assert digests == {k: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in v).encode()).hexdigest() for k, v in said.items()}


def test_faults_are_counted_once(spark):
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "so"), (1, 5, "assistant", "so"), (1, 6, "user", " ")]
    report, _ = repair.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [tuple(r) for r in report.collect()] == [(1, 3, 1, 2, 1, 2, 10, "KDKDD")]


def test_no_rows(spark):
    report, turns = repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == turns.count() == repair.digests(turns).count() == 0
