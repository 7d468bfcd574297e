"""The stages of the corpus pipeline on small made-up tables."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import jobs


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Distinct documents, junk, exact and near copies, and passages that return; half of the documents have labels."""
    pick, root = random.Random(12), str(tmp_path_factory.mktemp("corpus"))

    def words(n, junk=False):
        return ["".join(pick.choices("abcdefghij" + "#$%" * 6 * junk, k=6)) for _ in range(n)]

    clean = [words(120) for _ in range(60)]
    texts = [" ".join(w) for w in clean]
    texts += [" ".join(words(120, junk=True)) for _ in range(20)]
    texts += [texts[0], " ".join([*clean[1][:60], "changed", *clean[1][61:]]), " ".join([*words(80), *clean[2][10:90], *words(80)]), None, "short"]
    rows = [(k, t, "en", "web", len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{root}/documents.parquet")
    labels = [(k, int(not 60 <= k < 80), 0) for k in range(0, 84, 2)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, dict(enumerate(texts))


def test_each_stage_does_its_part(spark, corpus):
    root, texts = corpus
    docs = jobs.table(spark, root, "documents")
    good = corpus_pipeline.drop_poor_documents(spark, docs, root)
    assert good.columns == docs.columns and {r.doc_id for r in good.collect()} == {*range(60), 80, 81, 82}
    single = corpus_pipeline.drop_near_duplicates(spark, good, root)
    assert single.columns == docs.columns and {r.doc_id for r in single.collect()} == {*range(60), 82}
    twice = corpus_pipeline.drop_near_duplicates(spark, good.unionByName(good), root)
    assert twice.count() == 2 * 61
    rows = {r.doc_id: r for r in corpus_pipeline.remove_repeated_passages(spark, single, root).collect()}
    own = texts[82].split()
    assert {k: r.text for k, r in rows.items()} == {k: texts[k] for k in range(60)} | {82: " ".join(own[:80] + own[160:])}
    assert all(r.n_chars == len(r.text) for r in rows.values())


def test_all_stages_end_in_sequences(spark, corpus, tokenizer):
    root, texts = corpus
    library = Tokenizer.from_file(tokenizer)
    sequences = corpus_pipeline.run(spark, root).collect()
    packed = {p.doc_id: np.frombuffer(r.ids, "<u4")[p.offset:p.offset + p.length].tolist() for r in sequences for p in r.pieces}
    assert set(packed) == {*range(60), 82}
    assert all(packed[k][:-1] == library.encode(texts[k], add_special_tokens=False).ids for k in range(60))
