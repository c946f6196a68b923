"""Whitening, ranked search and mixing against brute force, on small invented rows."""

import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from frota.llm import lexical_search, mixing, queries, whitening


@pytest.mark.parametrize("count_members", [False, True])
def test_whitening_equals_brute_force(spark, count_members):
    dice = np.random.default_rng(1)
    vectors = [row.tolist() for row in dice.standard_normal((60, 8)) @ dice.standard_normal((8, 8))]
    vectors += [vectors[0]] * 40 + [vectors[1]] * 3 + [[1.5, -0.1]]
    odd = [None, [None] * 8, [float("nan")] * 8, [float("-inf")] + [0.0] * 7]
    rows = [(i, vector, "extra") for i, vector in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    found = {row.row.vec_id: row for row in whitening.whiten(table, count_members=count_members).collect()}
    assert sorted(found) == list(range(len(vectors)))

    x = np.array([np.floor(256 * np.array(vector + [0.0] * (8 - len(vector)))) for vector in vectors]).astype(int)
    fit = x if count_members else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (x - sums / n) @ axes[:, :3:-1] / np.sqrt(values[:3:-1])
    for i, row in found.items():
        assert row.n == n and row.deviation == sum(int(n * a - s) ** 2 for a, s in zip(x[i].tolist(), sums.tolist()))
        signs = np.sign(np.array(found[0].whitened) * white[0])
        assert np.allclose(row.whitened, white[i] * signs, atol=1e-9)
        assert np.allclose(row.explained, values[:3:-1] / values.sum()) and row.identity_error < 1e-9


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    for vectors in ([[1.0, 2.0]] * 3, [[]]):
        found = whitening.whiten(spark.createDataFrame(list(enumerate(vectors)), schema)).collect()
        assert [(list(row.whitened), int(row.deviation), row.n) for row in found] == [([], 0, 1)] * len(vectors)
    flat = whitening.whiten(spark.createDataFrame([(1, [1.0, 5.0]), (2, [3.0, 5.0])], schema)).collect()
    assert sorted(round(row.whitened[0], 9) for row in flat) == [-1, 1] and len(flat[0].whitened) == 1


def brute_force_ranks(docs, items, k):
    def words(text):
        lowered = re.sub("[A-Z]", lambda match: match.group().lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    held = [(i, Counter(words(text))) for i, text in docs if words(text)]
    terms, df = sum(sum(own.values()) for _, own in held), Counter(term for _, own in held for term in own)
    weight = {term: int(1000 * np.log((2 * len(held) + 2) / (2 * n + 1))) for term, n in df.items()}
    found = []
    for item, text in items:
        scores = []
        for i, own in held:
            m = 75 + 25 * sum(own.values()) * len(held) // terms
            score = sum(weight[t] * (10 ** 9 * own[t] // (1000 * own[t] + 12 * m)) for t in words(text) if own[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_ranked_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "_STEP", 16)
    dice = random.Random(8)
    words = [f"W{i}" for i in range(300)] + ["Été", "ÉTÉ", "naïve"]
    common = words[::-1]
    texts = [" ".join(dice.choices(words, k=dice.randrange(1, 60)) + dice.choices(common[:6], k=9)) for _ in range(400)]
    texts += [texts[0]] * 30 + [None, "", "...", "w1-w2_w3\x00w4", " ".join(words * 30)]
    docs = [(i * 7 % 1009, text) for i, text in enumerate(texts)] + [(None, texts[1])]
    items = [(i, " ".join(dice.choices(words, k=12) + common[:3] * 2)) for i in range(15)] + [(90, "Été"), (91, None), (92, "absent"), (93, "")]
    table = spark.createDataFrame([(i, text, 1) for i, text in docs], "doc_id long, text string, length int").repartition(3)
    asked = spark.createDataFrame([*items, items[0], (None, "w1")], "item_id long, text string")
    expected = brute_force_ranks(docs, items, 20)
    assert sorted(map(tuple, lexical_search.rank(table, asked).collect())) == expected and len(expected) > 300
    assert sorted(map(tuple, lexical_search.rank(table, asked, block_chars=300).collect())) == expected
    assert lexical_search.rank(table.limit(0), asked).count() == 0 == lexical_search.rank(table, asked.limit(0)).count()


def test_ranked_documents_equal_sql(spark, sf001):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf001, name)}.parquet')")
    expected = con.execute(lexical_search.RANKED_DOCUMENTS_SQL).fetchall()
    assert sorted(map(tuple, queries.ranked_documents(spark, sf001).collect())) == sorted(expected)


def filled(sizes, weights, total, most):
    """Targets by the rule as it is told: stop at the limit, share the rest again."""
    target, free = dict.fromkeys(sizes, 0.0), set(sizes)
    while free:
        left = total - sum(target[s] for s in sizes if s not in free)
        share = {s: left * weights[s] / sum(weights[o] for o in free) for s in free}
        above = {s for s in free if share[s] >= most * sizes[s]}
        target.update({s: min(share[s], most * sizes[s]) for s in free})
        if not above:
            break
        free -= above
    return target


def test_mix_reaches_its_targets(spark):
    dice = random.Random(3)
    names = ["b", "a", "é", None, "Z", "", "hot"]
    rows = [(i, " \t".join(["word"] * dice.choice([1, 5, 40, 300])) + "\x0b", dice.choice(names + ["hot"] * 5), "x") for i in range(900)]
    rows += [(1000, None, "a", "x"), (1001, "", "only empty", "x"), (None, "one two", None, "x"), (None, "one two", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = filled(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(ordered)}, 1.5 * sum(sizes.values()), 2)
    mixed = mixing.mix(docs).checkpoint()
    taken = Counter()
    for row in mixed.collect():
        source, words = row.row.source, row["size"] * row.copies + row.part
        taken[source] += words
        assert row["size"] == len((row.row.text or "").split()) and words <= 2 * row["size"]
        assert row.source_size == sizes[source] and row.target == pytest.approx(expected[source])
    assert mixed.count() == len(rows)
    assert all(abs(taken[s] - expected[s]) <= 3 for s in sizes)
    again = mixing.mix(docs.repartition(7)).select("row", "copies", "part")
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed.select("row", "copies", "part").collect()))
    texts = Counter()
    for row in mixing.mixed_texts(mixed).collect():
        texts[row.row.source] += len((row.text or "").split())
    assert +texts == +taken
    assert mixing.mix(docs.limit(0)).count() == 0


def test_more_than_all_repetitions_is_not_taken(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, " c d e", "y")], "doc_id long, text string, source string")
    assert {(row.target, row.copies, row.part) for row in mixing.mix(docs, share=9.0).collect()} == {(4.0, 2, 0), (6.0, 2, 0)}
    half = mixing.mix(docs, cycle=[1], share=0.4).collect()
    assert {(row.target, row.part) for row in half} == {(1.0, 1)}
    assert {row.text.strip() for row in mixing.mixed_texts(mixing.mix(docs, cycle=[1], share=0.4)).collect()} == {"a", "c"}
