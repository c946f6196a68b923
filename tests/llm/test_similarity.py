"""Near duplicates of texts and embeddings, and benchmark items, against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from frota.llm import decontamination, embedding_duplicates, near_duplicates


def classes(pairs, ids):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            if least[a] != low or least[b] != low:
                least[a] = least[b] = low
                changed = True
    return least


@pytest.fixture(scope="module")
def corpus():
    """Invented texts: random words, near and equal copies, a common passage, and odd rows."""
    dice = random.Random(5)
    words = [f"w{i}" for i in range(4000)]
    texts = [dice.choices(words, k=dice.randrange(30, 200)) for _ in range(150)]
    passage = dice.choices(words, k=60)
    for base in texts[:40]:
        for _ in range(dice.randrange(1, 6)):
            copy = list(base)
            for _ in range(dice.randrange(0, 4)):
                copy[dice.randrange(len(copy))] = dice.choice(words)
            texts.append(copy)
    texts += [dice.choices(words, k=80) + passage for _ in range(100)]
    texts += [texts[0]] * 90 + [["One"], ["one"], ["two", "words"], []]
    return {i: " ".join(text) for i, text in enumerate(texts)}


def test_large_tiles_are_compared_in_slices():
    """Set i holds the numbers i to i + 99, so it is similar to the sets up to 11 places away."""
    count = 2500
    order = np.random.default_rng(3).permutation(count)
    sets = [np.arange(i, i + 100, dtype=np.uint64).tobytes() for i in order]
    table = pa.table({"node": order, "part": np.zeros(count, int), "copies": np.ones(count, int), "grams": sets,
                      "lost": np.zeros(count, int), "base": np.zeros(count, int)})
    found = near_duplicates.compare_sets(table, 0.8).to_pydict()
    assert dict(zip(found["node"], found["links"])) == {i: min(i, 11) + min(count - 1 - i, 11) for i in range(count)}
    assert len(set(found["root"])) == 1


def test_near_duplicates_equal_brute_force(spark, corpus):
    sets = {}
    for i, text in corpus.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    links = dict.fromkeys(sets, 0)
    for pair in pairs:
        for i in pair:
            links[i] += 1
    rows = [(i, text, "x") for i, text in corpus.items()]
    docs = spark.createDataFrame([*rows, (9999, None, None), (None, "One", "x")], "doc_id long, text string, node string")
    found = {row.doc_id: (row.class_id, row.n_links) for row in near_duplicates.near_duplicates(docs, limit=16).collect()}
    least = classes(pairs, sets)
    assert found == {i: (least[i], links[i]) for i in sets} | {9999: (9999, 0), None: (None, 0)}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_pairs_count_once_where_a_part_is_empty(spark, monkeypatch):
    """Groups of four, dealt into four or more parts, of which some stay empty."""
    monkeypatch.setattr(near_duplicates, "_TILE_BYTES", 4096)
    monkeypatch.setattr(embedding_duplicates, "_COORDINATES", 2 * 8)
    texts = [(i, " ".join(f"g{i // 4}w{k}" for k in range(60)) + f" end{i}") for i in range(40)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {row.doc_id: (row.class_id, row.n_links) for row in found} == {i: (i // 4 * 4, 3) for i in range(40)}
    vectors = [(i, [1.0, 0.001 * (i % 4), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0], i // 4) for i in range(40)]
    found = embedding_duplicates.near_duplicates(spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")).collect()
    assert {row.vec_id: (row.component_id, row.n_links) for row in found} == {i: (i // 4 * 4, 3) for i in range(40)}


def test_repeated_rows_count_each_time(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text), (1, text), (1, text.upper()), (2, text + " end"), (3, "another text"), (3, "another text"), (4, text + " End")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 4)] * 3 + [(2, 1, 4), (3, 3, 1), (3, 3, 1), (4, 1, 4)]


def test_leaders_of_a_bucket_meet_in_bounded_tiles(spark, monkeypatch):
    """Pairs of sketches that agree in half of their places, all in one bucket."""
    link = near_duplicates.link_likely

    def bounded(table, least):
        assert table.num_rows <= 100
        return link(table, least)

    monkeypatch.setattr(near_duplicates, "_LEADERS", 50, raising=False)
    monkeypatch.setattr(near_duplicates, "link_likely", bounded)
    dice = np.random.default_rng(4)
    marks = dice.integers(0, 256, (400, 64), np.uint8)
    marks[1::2, :32] = marks[::2, :32]
    nodes = spark.createDataFrame([(i, bytearray(row.tobytes())) for i, row in enumerate(marks)], "node long, sketch binary")
    links = nodes.selectExpr("7L as bucket", "true as divided", "node", "node as root", "true as leads")
    found = near_duplicates._between(links, nodes).where("node != root").select("node", "root").distinct().collect()
    assert {tuple(sorted(row)) for row in found} == {(i, i + 1) for i in range(0, 400, 2)}


def test_embeddings_equal_brute_force(spark):
    dice = np.random.default_rng(3)
    base = dice.standard_normal((300, 64))
    near = np.repeat(base[:20], 15, axis=0) + 0.2 * dice.standard_normal((300, 64))
    vectors = np.concatenate([base, near, base[:5] * 2, base[:5]]).astype(np.float32)
    labels = dice.integers(0, 2, len(vectors))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    least = classes(list(zip(*map(np.ndarray.tolist, np.nonzero(linked)))), range(len(vectors)))
    odd = [None, [0.0] * 64, [float("nan")] * 64, [None] * 64, [], [float("inf")] * 64]
    rows = [(i, vector.tolist(), int(label)) for i, (vector, label) in enumerate(zip(vectors, labels))]
    rows += [(1000 + i, vector, 1) for i, vector in enumerate(odd)] + [(1100, vectors[0].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {row.vec_id: tuple(row)[1:] for row in embedding_duplicates.near_duplicates(table).collect()}
    expected = {i: (int(linked[i].sum()), least[i], least[i] == i) for i in range(len(vectors))}
    assert linked.sum() > 500
    assert found == expected | {i: (0, i, True) for i in [*range(1000, 1000 + len(odd)), 1100]}


def test_short_benchmark_items_are_found_as_whole_words(spark):
    texts = ["He asked: Who  wrote it? Nobody knew.", "who wrote its end", "Who wrote it", "who wrota it", "anyone", "One by one", " ", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Who wrote it"), (2, "one"), (3, " \n"), (4, ""), (5, None)], "item_id long, text string")
    found = decontamination.find_items(docs, benchmark, edits=0.1, keep=["doc_id"]).select("row.doc_id", "item_id", "edits").collect()
    assert sorted(map(tuple, found)) == [(0, 1, 0), (2, 1, 0), (5, 2, 0)]
    assert {row.doc_id for row in decontamination.without_items(docs, benchmark).collect()} == {1, 3, 4, 6, 7}


def edit_distance_inside(item, text):
    row = [0] * (len(text) + 1)
    for i, sign in enumerate(item, 1):
        last, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j - 1] + (sign != other), last[j] + 1, row[-1] + 1))
    return min(row)


def test_edited_benchmark_items_are_found(spark):
    dice = random.Random(2)
    items = [(i, "".join(dice.choices("abcdefgh ", k=dice.randrange(60, 120)))) for i in range(12)]
    rows = []
    for i in range(150):
        text = "".join(dice.choices("abcdefgh ", k=300))
        if i % 3:
            part = list(dice.choice(items)[1])
            for _ in range(dice.randrange(0, 9)):
                at = dice.randrange(len(part))
                part[at:at + dice.randrange(0, 2)] = dice.choice(["", "x", "YZ"])
            text = text[:150] + "  " + "".join(part).upper() + "\n" + text[150:]
        rows.append((i, text))
    expected = set()
    for i, text in rows:
        for number, item in items:
            item, plain = decontamination.normalise(item), decontamination.normalise(text)
            edits = edit_distance_inside(item, plain)
            if edits <= int(len(item) * 0.05):
                expected.add((i, number, edits))
    docs = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (77, None), (78, "short"), (None, "x" * 50)], "item_id long, text string")
    found = decontamination.find_items(docs, benchmark, keep=["doc_id"])
    assert set(map(tuple, found.select("row.doc_id", "item_id", "edits").collect())) == expected and len(expected) > 30
    in_blocks = decontamination.find_items(docs, benchmark, block_chars=300)
    assert set(map(tuple, in_blocks.select("row.doc_id", "item_id", "edits").collect())) == expected
    # An item with two texts is found once in a document, whatever the number of blocks.
    double = benchmark.unionByName(benchmark.where("item_id < 12").selectExpr("item_id", "concat(text, ' x') AS text"))
    whole, in_blocks = (decontamination.find_items(docs, double, block_chars=n).select("row.doc_id", "item_id", "edits").collect() for n in (10 ** 6, 300))
    assert sorted(whole) == sorted(in_blocks) and len({row[:2] for row in whole}) == len(whole)
    clean = {row.doc_id for row in decontamination.without_items(docs, benchmark).collect()}
    assert clean == {*range(150), 500, 501} - {i for i, _, _ in expected}
    assert decontamination.find_items(docs, benchmark.limit(0)).count() == 0
