"""Every text and vector job on repeated rows, very long texts, clashing columns and empty tables.

All texts, addresses, keys and labels are made up for the test.
"""

import os
import random
from collections import Counter

import pytest

from frota.llm import queries

SCANS = [queries.personal_data_spans, queries.secret_spans, queries.document_licenses]
TOKENS = [queries.byte_bpe_round_trip, queries.document_token_counts]
LEARNED = [queries.document_languages, queries.document_toxicity]
JOINS = [queries.similar_documents, queries.benchmark_leaks, queries.ranked_documents, queries.mixed_documents,
         queries.similar_embeddings, queries.whitened_embeddings]
CLASHING = "row string, spans string, score string, found int, words int, named int, long int, n int, size string"


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The same tables once, with each row twice, and empty."""
    dice = random.Random(21)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ter", "sun") for b in ("ra", "den", "fil", "gos")]
    plain = [" ".join(dice.choices(words, k=40)) for _ in range(30)]
    key = "".join(dice.choices("ABCDEFabcdefXYZxyz0123456789", k=40))
    odd = [None, "", " ", "Write to jo@example.org or 10.0.0.1.", f"password = {key}", "Released under the MIT License.", "\x00 é \U0001f600",
           " ".join(dice.choices(words, k=60_000)) + f" jo@example.org token: {key} licensed under the MIT License."]
    documents = [(i, text, ["aa", None][i % 2], ["web", None, "book"][i % 3], *[None] * 9) for i, text in enumerate(plain + odd)]
    tables = {
        "documents": (documents, f"doc_id long, text string, lang string, source string, {CLASHING}"),
        "labels": ([(i, i % 2) for i in range(30)], "doc_id long, toxic int"),
        "benchmark": ([(1, plain[3]), (2, None), (3, "")], "item_id long, text string"),
        "embeddings": ([(i, [dice.gauss(0, 1) for _ in range(8)], i % 2) for i in range(40)] + [(50, None, 1), (51, [0.0] * 8, None)],
                       "vec_id long, embedding array<float>, label int"),
    }
    root = tmp_path_factory.mktemp("odd")
    for name, (rows, schema) in tables.items():
        for kind, copies in (("once", 1), ("twice", 2 if name in ("documents", "embeddings") else 1), ("empty", 0)):
            spark.createDataFrame(rows * copies, schema).write.parquet(str(root / kind / f"{name}.parquet"))
    return root


def _counted(frame):
    return Counter(str(row) for row in frame.collect())


@pytest.mark.parametrize("job", SCANS + TOKENS, ids=lambda job: job.__name__)
def test_repeated_texts_give_repeated_results(spark, folders, job):
    if job in TOKENS and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    once, twice = (_counted(job(spark, str(folders / kind))) for kind in ("once", "twice"))
    assert sum(once.values()) == 38 and twice == Counter({row: 2 * n for row, n in once.items()})


@pytest.mark.parametrize("job", LEARNED, ids=lambda job: job.__name__)
def test_learned_jobs_score_every_row(spark, folders, job):
    rows = job(spark, str(folders / "twice")).collect()
    assert Counter(row.doc_id for row in rows) == {i: 2 for i in range(38)}
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({tuple(row) for row in rows}) == 38


@pytest.mark.parametrize("job", JOINS, ids=lambda job: job.__name__)
def test_joins_take_repeated_rows(spark, folders, job):
    assert job(spark, str(folders / "twice")).count() > 0


@pytest.mark.parametrize("job", SCANS + TOKENS + LEARNED + JOINS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, folders, job):
    if job in TOKENS and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    assert job(spark, str(folders / "empty")).count() == 0
