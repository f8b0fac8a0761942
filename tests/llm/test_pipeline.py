"""The corpus pipeline from raw documents to packed tokens."""

import os

import numpy as np

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    # Made-up documents for the test; only the first and the fifth should be left.
    first = [f"w{i}" for i in range(300)]
    near = [*first[:150], "other", *first[151:]]
    rows = [
        (1, " ".join(first)),
        (2, "  ".join(first)),
        (3, " ".join(near)),
        (4, "too short"),
        (5, " ".join(f"v{i}" for i in range(100)) + " mail jo@example.com"),
        (6, None),
    ]
    docs = spark.createDataFrame([(*r, "en", "host", 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(packed) == [1, 5]

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = np.frombuffer(packed[5].ids, "<u4").tolist()
    assert ids == [*tokenizer.encode(rows[4][1].replace("jo@example.com", "[email]"), add_special_tokens=False).ids, 0]
