"""All stages of the corpus pipeline over odd rows. The texts are made up from a few sentences."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, turns string, col int, row int, copy string"
ENGLISH = "the quick brown fox and the lazy dog were there when all of the people came over to look at them".split()
GERMAN = "der schnelle braune fuchs und der faule hund waren da als alle leute kamen um sie sich anzusehen".split()


def _document(rng, i, words, lang):
    text = " ".join(rng.choices(words, k=60))
    return (i, text, lang, rng.choice(["a", "b", None]), len(text), "x", 1, 2, None)


@pytest.fixture
def run(spark, tmp_path):
    def after_each_stage(rows):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
        docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
        for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
            docs = spark.read.parquet(f"{tmp_path}/{k}")
            seen.append(docs)
        return seen

    return after_each_stage


def test_documents_without_an_own_id_stay(run):
    rng = random.Random(6)
    rows = [_document(rng, i, *((ENGLISH, "en"), (GERMAN, "de"))[i % 2]) for i in range(60)]
    other = [_document(rng, i, ENGLISH, "en") for i in (None, None, 7, 7)]
    junk = [(100 + i, t, "en", "a", 0, None, None, None, None) for i, t in enumerate([None, "", "12 345"])]
    seen = run(rows + other + junk + rows[:5] + [other[0]])
    languages, exact, near, mixed, packed = seen
    assert all(d.columns == [c.split()[0] for c in SCHEMA.split(", ")] for d in seen[:4])
    texts = sorted(r[1] for r in rows + other)
    assert languages.count() == len(texts) + 6
    assert sorted(r["text"] for r in exact.collect()) == texts == sorted(r["text"] for r in near.collect())
    assert {r["text"] for r in mixed.collect()} <= set(texts) and mixed.count() > 30
    assert packed.where("piece = 0").count() == mixed.count()


def test_nothing_in_nothing_out(run):
    assert [d.count() for d in run([])] == [0] * 5
