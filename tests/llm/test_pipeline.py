"""The corpus pipeline on a small folder of tables. All texts are made up for the test."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from annuaire.session import work_path


def sentence(seed: int, n: int = 60) -> str:
    return " ".join(f"word{i}" for i in np.random.default_rng(seed).integers(0, 5000, n))


def test_stages_keep_columns_and_clean_documents(spark):
    # "grumf" stands for an insult that only the labels reveal.
    rows = [(i, sentence(i) + (" grumf grumfen grumf" if i % 5 == 0 else ""), "en", "src1", f"d{i}", 0.9) for i in range(300)]
    rows += [(400, rows[1][1], "en", "src1", "d400", 0.9), (401, rows[2][1] + " end", "en", "src1", "d401", 0.9),
             (402, None, None, None, None, None)]
    folder = work_path(spark, "pipeline-tables")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, domain string, toxicity double")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")

    given = {r[0]: r for r in rows}
    clean = {i for i in given if i % 5 or i >= 400}
    expected = [clean, clean - {1}, clean - {1, 401}]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, expected):
        docs = stage(spark, docs, folder)
        found = docs.collect()
        assert docs.columns == ["doc_id", "text", "lang", "source", "domain", "toxicity"]
        assert {r.doc_id for r in found} == ids and all(tuple(r) == given[r.doc_id] for r in found), name

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in encoded} - {402} == expected[-1] - {402}
    assert all(r.ids == library.encode(given[r.doc_id][1] or "", add_special_tokens=False).ids for r in encoded)
