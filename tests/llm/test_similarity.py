"""Joins and passage removal against brute force, on small made-up rows."""

import hashlib
import math
import random
import re
from itertools import combinations

import numpy as np
import pytest

from edgebook.llm import hashblocks, jaccard_join, repeated_passages, textwords, vector_links
from edgebook.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed=4):
    """Copies, near copies, shared passages and odd texts, all made up."""
    random.seed(seed)
    words = [f"w{i}é" for i in range(400)]
    base = [" ".join(random.choices(words, k=random.randint(20, 90))) for _ in range(12)]
    texts = list(base)
    for text in base * 6:
        copy = text.split(" ")
        for _ in range(random.randint(0, 3)):
            copy[random.randrange(len(copy))] = random.choice(words)
        texts.append(" ".join(copy))
    texts += [base[0] + "\n" + base[1], base[2].upper(), "", None, "  \n", "one", "ONE", "one two three", "x" * 70_000]
    rows = [(i, text) for i, text in enumerate(texts)]
    return [*rows, rows[3], (3, "another text of the same id"), (None, base[0]), (None, None)]


def roots(ids, links):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return root


def by_id(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, r[1:]))


def test_near_duplicates_match_all_pairs(spark):
    rows = made_up_texts()
    sets = []
    for _, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [
        (rows[i][0], rows[j][0])
        for i, j in combinations(range(len(rows)), 2)
        if sets[i] and None not in (rows[i][0], rows[j][0]) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    root = roots({i for i, _ in rows if i is not None}, links)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, n_shingles string")
    found = {(r[0], r[1]): r[2] for r in jaccard_join.near_duplicates(docs).collect()}
    assert len(links) > 50
    for (i, _), shingles in zip(rows, sets, strict=True):
        if i != 3:
            assert found[i, len(shingles)] == (None if i is None else root(i))


def test_rows_repeated_in_another_partition_all_stay(spark):
    once, twice = (
        by_id(jaccard_join.near_duplicates(spark.createDataFrame(spark.sparkContext.parallelize(made_up_texts() * n, n), "doc_id bigint, text string")).collect())
        for n in (1, 2)
    )
    assert twice == by_id(once * 2)


def test_regions_of_many_tiles_give_the_same_groups(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_texts(), "doc_id bigint, text string")
    whole = by_id(jaccard_join.near_duplicates(docs).collect())
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 200)
    assert by_id(jaccard_join.near_duplicates(docs).collect()) == whole


def test_components_of_a_chain_and_a_ring(spark):
    chain = random.Random(3).sample(range(900), 40)
    links = [*zip(chain, chain[1:])] + [(1000, 1001), (1001, 1002), (1002, 1000), (7000, 7000)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    groups = {}
    for node, component in found:
        groups.setdefault(component, set()).add(node)
    assert sorted(groups.values(), key=min) == [set(chain), {1000, 1001, 1002}]
    assert all(component == min(members) for component, members in groups.items())


def test_repeated_windows_match_brute_force(spark):
    rows = made_up_texts(5)
    words = [WORD.findall(text or "") for _, text in rows]
    first = {}
    for (i, _), own in zip(rows, words, strict=True):
        for k in range(len(own) - 12 if i is not None else 0):
            window = tuple(own[k : k + 13])
            first[window] = min(i, first.get(window, i))
    expected = []
    for (i, _), own in zip(rows, words, strict=True):
        gone = set()
        for k in range(len(own) - 12 if i is not None else 0):
            if first[tuple(own[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        expected.append((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, tag int")
    found = [(r.doc_id, r.n_words, r.n_removed, " ".join(WORD.findall(r.kept_text or ""))) for r in repeated_passages.remove_repeats(docs).collect()]
    assert by_id(found) == by_id(expected)
    assert sum(r[2] for r in expected) > 100


def test_texts_of_one_id_all_lose_an_earlier_passage(spark):
    # Made-up texts: the passage of document 1 is in two texts of id 5, which lie in another partition.
    passage = " ".join(f"p{i}" for i in range(13))
    rows = [(1, passage), (2, "z"), (5, f"{passage} x"), (5, f"{passage} y")]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id bigint, text string")
    found = repeated_passages.remove_repeats(docs).collect()
    assert by_id((r.doc_id, r.n_removed, r.kept_text) for r in found) == [(1, 0, passage), (2, 0, "z"), (5, 13, "x"), (5, 13, "y")]


def test_vector_links_recall_all_pairs(spark):
    random.seed(2)
    centre = [[random.gauss(0, 1) for _ in range(16)] for _ in range(6)]
    rows = [(i, [x + random.gauss(0, 0.15) for x in centre[i % 6]], i % 2) for i in range(90)]
    rows += [(90, rows[0][1], 0), (91, rows[0][1], None), (92, None, 0), (93, [0.0] * 16, 0), (94, [math.nan] + [1.0] * 15, 0), (95, [None] + [1.0] * 15, 0), (96, [1.0, 2.0], 0), (97, [], 1)]

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b, strict=True)) / math.hypot(*a) / math.hypot(*b)

    usable = [r for r in rows if r[0] < 91]
    links = [(a[0], b[0]) for a, b in combinations(usable, 2) if a[2] == b[2] and cosine(a[1], b[1]) >= 0.93]
    degree = {r[0]: sum(r[0] in link for link in links) for r in rows}
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = by_id(vector_links.link_vectors(frame).collect())
    assert len(links) > 100
    assert [r[0] for r in found] == [r[0] for r in rows]
    # The index may miss a pair at the limit, but makes none up.
    assert all(links <= degree[i] for i, links, _, _ in found)
    assert sum(r[1] for r in found) >= 0.95 * sum(degree.values())
    root = roots([r[0] for r in rows], links)
    assert all(root(component) == root(i) and kept == (component == i) for i, _, component, kept in found)
    assert found[90][2] == found[0][2]


@pytest.mark.parametrize("run", [jaccard_join.near_duplicates, repeated_passages.remove_repeats])
def test_empty_tables_give_no_rows(spark, run):
    assert run(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_word_hashes_do_not_depend_on_slices(monkeypatch):
    import pyarrow as pa

    texts = pa.array([t for _, t in made_up_texts()], pa.string())
    whole, counts = textwords.hash_words(texts, textwords.SPACED)
    monkeypatch.setattr(textwords, "SLICE_BYTES", 50)
    parts, same = textwords.hash_words(texts, textwords.SPACED)
    assert (whole == parts).all() and (counts == same).all()

@pytest.mark.parametrize("buckets", [12, 600, 36_000])
def test_a_piece_sends_each_bucket_only_its_own_texts(buckets):
    draws = np.random.default_rng(3)
    hashes, texts = draws.integers(0, 1 << 63, 200_000, dtype=np.uint64) * np.uint64(2), np.sort(draws.integers(0, 3_000, 200_000))
    dealt = hashblocks.split_by_bucket(hashes, texts, buckets, 7)
    sent = sum(len(x) for column in (dealt.hashes, dealt.index, dealt.per_text(np.arange(3_000, dtype="<i8"))) for x in column.to_pylist())
    # Seven bytes a hash, two for its text, and at most one id each.
    assert sent <= 200_000 * (7 + 2 + 8)
    back = []
    for packed, index, members in zip(dealt.hashes, dealt.index, dealt.members, strict=True):
        own = np.frombuffer(members.as_buffer(), "<u2")[np.frombuffer(index.as_buffer(), "<u2")]
        back += zip(hashblocks.from_bytes(np.frombuffer(packed.as_buffer(), np.uint8), 7).tolist(), own.tolist(), strict=True)
    assert sorted(back) == sorted(zip((hashes & np.uint64((1 << 56) - 1)).tolist(), texts.tolist(), strict=True))
