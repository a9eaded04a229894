"""Exact dedup, near-duplicates and repeated passages against brute force."""

import hashlib
import random

import numpy as np
import xxhash

from blotter.llm import exact_dedup, simhash, substrings

SCHEMA = "doc_id long, text string, digest string, key int"


def frame(spark, texts, parts=4):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA).repartition(parts)


def test_equal_texts_keep_the_largest_key(spark):
    texts = [None, "", "A b", "a B", "É", "é", "x" * 100_000, "X" * 100_000, " ", "a b"] + ["same"] * 40
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(b"".join(bytes([b | 32]) if 65 <= b <= 90 else bytes([b]) for b in (t or "").encode()), []).append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(t).digest()) for t, g in groups.items() for i in g}
    marked = exact_dedup.mark_duplicates(frame(spark, texts))
    assert {(*r[:4], bytes(r[4])) for r in marked.collect()} == expected
    kept = exact_dedup.drop_duplicates(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "digest", "key"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())


def test_repeated_rows_and_null_keys_leave_one(spark):
    rows = [(5, "a", "", 1), (5, "a", "", 1), (None, "a", "", 1), (None, "b", "", 1), (None, "b", "", 1)]
    kept = exact_dedup.drop_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [("a", 5), ("b", None)]


def test_a_table_that_overflows_spills_and_stays_exact():
    draw = random.Random(5)
    texts = [str(draw.randrange(400)).encode() * 20 for _ in range(5000)]
    # Hashes of four bits: nearly all texts collide.
    records = [(xxhash.xxh3_64_intdigest(t) % 16, t, i, 1) for i, t in enumerate(texts)]
    found = {e[1]: (e[2], e[3]) for e in exact_dedup.grace_distinct(iter(records), limit=5_000)}
    assert found == {t: (max(i for i, u in enumerate(texts) if u == t), texts.count(t)) for t in set(texts)}


def brute_components(prints, radius):
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and root[i] != root[j]:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return root


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = b"one two THREE four one two three four five".lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(b"one two\tTHREE four  one two three four\nfive ") == expected
    assert simhash.fingerprint(b" Two WORDS ") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(b" \n") == 0


def test_every_pair_within_the_radius_agrees_on_a_mask():
    draw = random.Random(2)
    for shift in range(5):
        masks = [int(m) for m in simhash.covering_masks(3, shift)]
        assert all(20 < m.bit_count() < 45 for m in masks)
        for _ in range(5000):
            change = sum(1 << b for b in draw.sample(range(64), 3))
            assert any(not change & m for m in masks)


def test_components_equal_brute_force(spark):
    draw = random.Random(8)
    prints = [0, 7]
    for _ in range(12):
        chain = [draw.getrandbits(64)]
        for _ in range(draw.randrange(25)):
            chain.append(draw.choice(chain) ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(1, 6))))
        prints += chain
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), 3)
    roots = {r.member: r.root for r in simhash.components(links, simhash.fresh_folder(spark, "test")).collect()}
    expected = brute_components(prints, 3)
    found = [roots.get(p, p) for p in signed]
    assert [[a == b for b in found] for a in found] == [[a == b for b in expected] for a in expected]


def test_a_large_bucket_is_linked_as_by_brute_force():
    draw = random.Random(4)
    prints = np.array(sorted({sum(1 << b for b in draw.sample(range(20), 4)) for _ in range(900)}), np.uint64)
    root = {int(p): int(p) for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in simhash.link(prints, 3):
        for x, y in zip(a.tolist(), b.tolist()):
            assert (x ^ y).bit_count() <= 3
            root[find(x)] = find(y)
    expected = brute_components(prints.tolist(), 3)
    assert len(prints) > simhash.DIRECT and len({find(int(p)) for p in prints}) == len(set(expected))


def test_near_duplicates_of_texts(spark):
    draw = random.Random(1)
    long = [f"w{draw.randrange(10**6)}" for _ in range(3000)]
    near = [*long[:1500], "changed", *long[1501:]]
    texts = [" ".join(long), " ".join(near), None, "", "alone here", " ".join(long).upper()]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 0}
    kept = simhash.drop_near_duplicates(frame(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4]
    assert simhash.near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_near_duplicates_without_a_key_leave_one(spark):
    draw = random.Random(3)
    long = [f"w{draw.randrange(10**6)}" for _ in range(3000)]
    rows = [(None, " ".join(long)), (None, " ".join([*long[:-1], "x"])), (None, "alone here"), (4, "a b c"), (None, "a B c"), (4, "other words")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 4 and {r.text for r in kept} >= {"alone here", "a b c", "other words"}


def test_repeated_passages_are_removed_as_by_brute_force(spark):
    draw = random.Random(6)
    passages = [[f"p{i}w{j % (7 + i)}" for j in range(30)] for i in range(6)]
    texts = [None, "", "short text", " ".join(["again"] * 70)]
    for _ in range(90):
        words = []
        for _ in range(draw.randrange(5)):
            passage, a = draw.choice(passages), draw.randrange(12)
            words += [f"n{draw.randrange(5)}" for _ in range(draw.randrange(15))] + passage[a : a + draw.randrange(30)]
        texts.append("\n ".join(words))
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= {*range(at, at + 20)} if window in seen else set()
            seen.add(window)
        expected[i] = (len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone))
    found = substrings.remove_repeats(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in found} == expected
    assert sum(n for _, n, _ in expected.values()) > 500
    assert substrings.remove_repeats(frame(spark, texts).limit(0)).count() == 0


def test_texts_that_share_a_key_lose_only_their_own_repeats(spark):
    passage, other = " ".join(f"p{i}" for i in range(25)), " ".join(f"q{i}" for i in range(25))
    long = " ".join(f"n{i}" for i in range(60))
    rows = [(1, passage), (2, f"{long} {passage}"), (2, other), (2, "short"), (None, f"{long} x {other} y {other}"), (None, "a b"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted((r.doc_id or 0, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in substrings.remove_repeats(docs).collect())
    # Those without a key come first, so key 2 loses what they and key 1 have.
    assert found == sorted([(1, 25, 0, passage), (2, 85, 85, ""), (2, 25, 25, ""), (2, 1, 0, "short"),
                            (0, 112, 25, f"{long} x {other} y"), (0, 2, 0, "a b"), (0, 0, 0, "")])
