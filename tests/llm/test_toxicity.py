"""Toxicity on made-up texts, and on the labelled documents it has not learnt from."""

import os
import random

import numpy as np
import pytest

from fleetlens.llm import toxicity

SYLLABLES = "ka lo mi ne ru ta vo shi pe du".split()


def chatter(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def model():
    # Invented words stand for insults.
    rng = random.Random(3)
    toxic = np.arange(300) % 4 == 0
    texts = [f"{chatter(rng, 40)} {rng.choice(['Blorgface!', 'zwickle']) if t else ''} {chatter(rng, 40)}" for t in toxic]
    return toxicity.fit_toxicity(texts, toxic)


def test_misspelt_insults_are_recognised_anywhere(model):
    rng = random.Random(9)
    insults = ["blorgface", "zwickle", "blorgfacce", "zwicckle", "blorgfaces"]
    toxic = model.scores([f"{chatter(rng, n)} {insult} {chatter(rng, n)}" for insult in insults for n in (0, 30, 3000)])
    clean = model.scores([chatter(rng, n) for n in (1, 5, 50, 500, 5000)])
    assert toxic.min() > clean.max() and toxic.min() > 0.3 > clean.max()


def test_every_row_gets_a_score(spark, model):
    rows = [(1, None, "a"), (2, "", "b"), (2, "", "b"), (None, "퟿ 😀 !!", "c"), (4, "x" * 3_000_000, "d")]
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score string"), model).collect()
    assert sorted((r.id or 0) for r in scored) == [0, 1, 2, 2, 4]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored)
    assert len({r.score for r in scored if r.id in (1, 2)}) == 1


def test_learning_without_texts():
    assert toxicity.fit_toxicity([], np.empty(0)).scores([None, "words"]).tolist() == pytest.approx([0.5, 0.5], abs=0.1)


def test_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = toxicity.toxicity_job(spark, root).filter("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    hits = sum(r.toxic and r.predicted for r in rows)
    assert hits >= 0.85 * sum(r.toxic for r in rows)
    assert hits >= 0.85 * sum(r.predicted for r in rows)
