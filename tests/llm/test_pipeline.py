"""The corpus pipeline from raw documents to packed sequences. All documents are made up for the test."""

import numpy as np
import pytest

import corpus_pipeline
from textlens.llm import packing


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(12)
    words = ["".join(rng.choice(list("aeioulmnrst"), rng.integers(3, 8))) for _ in range(500)]
    prose = lambda n: " ".join(rng.choice(words, n))
    rows, toxic = {}, {}
    for k in range(240):
        text = prose(60).split()
        if k % 4 == 0:  # invented insults
            for at in rng.integers(0, 60, 6):
                text[at] = ("zonkwit", "plimhead")[at % 2]
        rows[k], toxic[k] = " ".join(text), int(k % 4 == 0)
    item = prose(30)
    rows |= {301: rows[1] + " and", 302: prose(20) + " " + item, 303: prose(40) + " write to ann@example.org now", 304: None, 305: "", 306: prose(9000)}
    path = tmp_path_factory.mktemp("corpus")
    docs = [(k, text, "en", "web", None if text is None else len(text)) for k, text in rows.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 1, t) for k, t in toxic.items()], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path), rows


def test_pipeline(spark, folder):
    path, rows = folder
    pieces = corpus_pipeline.run(spark, path).toPandas()
    kept = {k for k in rows if (k >= 240 or k % 4) and k not in (301, 302)}
    assert set(pieces.doc_id) == kept
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= packing.SEQUENCE_TOKENS
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(corpus_pipeline.tokenizer_path())
    for k in (2, 303, 304, 305, 306):
        text = (rows[k] or "").replace("ann@example.org", "<email>")
        ids = [i for part in pieces[pieces.doc_id == k].sort_values("piece").ids for i in part]
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_TOKEN]
