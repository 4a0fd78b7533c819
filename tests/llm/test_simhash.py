"""Near-duplicate groups against a comparison of all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from runlens.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicate_groups


def expected_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    value = 0
    for bit in range(64):
        if sum(xxhash.xxh64_intdigest(s, 42) >> bit & 1 for s in shingles) * 2 > len(shingles):
            value |= 1 << bit
    return value


def expected_groups(values, max_bits):
    """Smallest index reachable over pairs within ``max_bits``, by repeated relaxation."""
    low = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if bin(a ^ b).count("1") <= max_bits and low[j] < low[i]:
                    low[i], changed = low[j], True
    return low


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"wörd{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(300)]
    texts = [None, "", " \t\n", "One two", "one TWO", "Ä b", "ä b", "a b c"]
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randrange(3)):
            copy[rng.randrange(300)] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(30)] + [texts[-1]]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, "One two", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = near_duplicate_groups(spark, docs).collect()
    assert len(got) == len(rows)
    prints = [expected_fingerprint(t) for t in texts]
    groups = expected_groups(prints, 3)
    for row in got:
        if row.doc_id is None:
            assert row.component_id == 3
        else:
            assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id]:016x}", groups[row.doc_id])
    kept = drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    expected = [i for i, low in enumerate(groups) if i == low]
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted([*expected, 3])


def test_links_at_every_distance(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(6)]
    values = list(base)
    for value in base:
        for distance in (1, 2, 3, 4):
            for _ in range(8):
                values.append(value ^ sum(1 << b for b in rng.sample(range(64), distance)))
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    frame = spark.createDataFrame([(v,) for v in signed], "fp long")
    for limit in (0, 1, 3, 5):
        got = {frozenset(r) for r in fingerprint_links(frame, limit).collect()}
        assert got == {frozenset((a, b)) for i, a in enumerate(signed) for b in signed[:i]
                       if bin((a ^ b) & (1 << 64) - 1).count("1") <= limit}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(spark, docs).collect() == []
    assert drop_near_duplicates(spark, docs).collect() == []


def test_index_is_not_broadcast(spark, capsys):
    # Few fingerprints look small, but their index has dozens of rows for each of them.
    fingerprint_links(spark.range(1000).select(F.col("id").alias("fp"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_texts_are_not_broadcast(spark, capsys):
    # Tables with a row for each text stay out of the driver, however small they look.
    docs = spark.createDataFrame([(1, "a b c"), (2, "A b c"), (3, "d e f")], "doc_id long, text string")
    near_duplicate_groups(spark, docs).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
