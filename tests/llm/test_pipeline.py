"""Test the corpus pipeline stage by stage and end to end."""

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from martline.llm.relations import stored
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import to_multiset


def test_each_stage_changes_only_targeted_rows(spark, tmp_path, word_bpe):
    # The insults and the password are fake test data.
    insults = "zorkwit plumbax yuzzard"
    password = "password=madeupforthetest"
    passage = generate_text(20, "passage")
    article = generate_text(200, "article")
    texts = [f"{generate_text(30, n)} {insults * (n % 4 == 0)}" for n in range(200)]
    tables = {
        "documents": {"doc_id": range(200), "text": texts},
        "labels": {
            "doc_id": range(200),
            "toxic": [int(insults in text) for text in texts],
        },
        "benchmark": {"item_id": [1], "text": [passage]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    toxic_row = (20, f"{article} {insults}")
    near_duplicate_row = (22, f"{article} more")
    contaminated_row = (23, passage)
    secret_row = (24, f"use {password} here")
    rows = [
        *EDGE_CASE_ROWS,
        toxic_row,
        (21, article),
        near_duplicate_row,
        contaminated_row,
        secret_row,
    ]
    duplicate_rows = [row for row in EDGE_CASE_ROWS if row[0] == 7] + [(8, "one id")]
    expected_changes = {
        "toxicity": ([toxic_row], []),
        "near_dedup": ([near_duplicate_row, *duplicate_rows], []),
        "decontamination": ([contaminated_row], []),
        "secret_scan": ([secret_row], [(24, "use password=[REDACTED] here")]),
    }
    docs_df, expected = make_documents_df(spark, rows), to_multiset(rows)
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(expected_changes)
    for name, stage in filter_stages:
        columns, docs_df = docs_df.dtypes, stored(stage(spark, docs_df, str(tmp_path)))
        expected = (
            expected
            - to_multiset(expected_changes[name][0])
            + to_multiset(expected_changes[name][1])
        )
        assert (
            docs_df.dtypes == columns
            and to_multiset(docs_df.select("doc_id", "text")) == expected
        ), name

    tokenizer = Tokenizer.from_file(word_bpe)
    encoded = {
        row.doc_id: row.ids for row in tokenize(spark, docs_df, str(tmp_path)).collect()
    }
    assert encoded == {
        doc_id: tokenizer.encode(text or "").ids for doc_id, text in expected
    }


def test_pipeline_retains_clean_sample_documents(spark, medium_tables, corpus):
    retained_ids = (
        corpus_pipeline.run(spark, medium_tables).toArrow()["doc_id"].to_pylist()
    )
    labels = pq.read_table(f"{medium_tables}/labels.parquet").to_pylist()
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]}
    assert (
        len({corpus[doc_id] for doc_id in retained_ids})
        == len(retained_ids)
        > 0.7 * len(corpus)
    )
    assert len(toxic_ids & set(retained_ids)) <= 0.1 * len(toxic_ids)


def test_empty_tables_return_no_rows(spark, medium_tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(f"{medium_tables}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "n_tokens", "ids", "decoded"]
        and result_df.isEmpty()
    )
