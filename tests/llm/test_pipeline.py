import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kerbline.llm.shards import read_documents
from kerbline.llm.tables import default_vocabulary, read_corpus_table
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_random_text,
    replace_words,
    read_sample_rows,
)
from tests.support import data_folder


def write_tables(data_dir, documents: list[dict]) -> str:
    for name, rows in (
        ("documents", documents),
        ("benchmark", read_sample_rows("benchmark")),
    ):
        table = pa.Table.from_pylist(
            rows, pq.read_schema(f"{data_folder('sf0.01')}/{name}.parquet")
        )
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["extra"] * len(rows), pa.string())
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_its_injected_bad_documents(spark, tmp_path):
    documents = read_sample_rows("documents", "sf0.001")
    english_texts = sorted(
        (row["text"] for row in documents if row["lang"] == "en"), key=len, reverse=True
    )
    reversed_texts = [" ".join(text.split()[::-1]) for text in english_texts]
    bad_texts_by_stage = {
        "language_id": {
            1000: None,
            1001: "",
            1002: "12 34",
            1003: make_random_text(0, 200),
        },
        "near_dedup": {
            1010: english_texts[0],
            1011: replace_words(english_texts[0], {50: "the"}),
        },
        "decontamination": {
            1020: f"{reversed_texts[0]} {read_sample_rows('benchmark')[0]['text']}"
        },
    }
    clean_texts = {
        1030: reversed_texts[20],
        1031: " ".join(reversed_texts[30:]),
        None: reversed_texts[10],
    }
    cases = [*bad_texts_by_stage.values(), clean_texts, clean_texts]
    injected_rows = [
        {"doc_id": doc_id, "text": text}
        for texts in cases
        for doc_id, text in texts.items()
    ]
    data_dir = write_tables(tmp_path, documents + injected_rows)

    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_docs = docs
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == input_docs.dtypes
        output_rows, input_rows = docs.collect(), input_docs.collect()
        removed_ids = {row.doc_id for row in input_rows} - {
            row.doc_id for row in output_rows
        }
        assert set(output_rows) < set(input_rows)
        if name in bad_texts_by_stage:
            assert {doc_id for doc_id in removed_ids if doc_id >= 1000} == set(
                bad_texts_by_stage[name]
            )
            assert len(removed_ids) < 0.2 * len(input_rows)
    non_null_ids = [row.doc_id for row in output_rows if row.doc_id is not None]
    assert len(non_null_ids) == len(set(non_null_ids))
    assert (
        np.mean([row.lang == "en" for row in output_rows])
        < np.mean([row.lang == "en" for row in input_rows]) - 0.05
    )

    tokenizer = Tokenizer.from_file(default_vocabulary().path)
    written_rows = (
        corpus_pipeline.write_tokens(spark, docs, data_dir)
        .select("doc_id", "ids_crc32")
        .collect()
    )
    assert len(written_rows) == len(output_rows)
    for row in output_rows:
        assert (
            row.doc_id,
            zlib.crc32(np.array([*tokenizer.encode(row.text).ids, 0], "<u4")),
        ) in written_rows


@pytest.mark.parametrize(
    "texts", [[], ["only words", "Only  words", None]], ids=["no rows", "no labels"]
)
def test_end_to_end_run_writes_readable_shards(spark, tmp_path, texts):
    data_dir = write_tables(
        tmp_path,
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )
    manifest_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/tokens")
    assert [row[:3] for row in manifest_df.collect()] == [(0, 0, 3)][: len(texts)]
    assert read_documents(spark, f"{data_dir}/tokens").count() == manifest_df.count()
