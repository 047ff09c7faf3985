"""Test the five-stage pipeline end to end on documents that include synthetic junk and duplicates."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tellerlake.llm import jobs
from tellerlake.llm.pieces import decode_pieces
from tests.llm.corpora import make_documents_df, generate_prose, words
from tests.support import assert_same_rows, make_df


def test_stages_drop_expected_documents_and_rerun_reuses_output(
    spark, tmp_path, piece_model
):
    texts = {i: generate_prose(i, 150) for i in range(400)}
    texts |= {
        400: "too short",
        401: " | ".join(words(1, 90)).upper(),
        402: texts[0].replace(" ", "  "),
    }
    texts |= {403: texts[1] + " One more line."}
    rows = [
        (i, text, "en", f"small{i % 4}" if i < 128 else "large")
        for i, text in texts.items()
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels = make_df(
        spark, "doc_id long, quality int", [*((i, 1) for i in range(200)), (401, 0)]
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    kept_ids = [
        set(pq.read_table(tmp_path / "out" / name)["doc_id"].to_pylist())
        for name, _ in corpus_pipeline.STAGES
    ]
    removed_ids = [
        before - after for before, after in zip([set(texts), *kept_ids], kept_ids)
    ]
    assert removed_ids[:3] == [{400, 401}, {402}, {403}] and not removed_ids[4]
    assert min(removed_ids[3]) >= 128 and 100 <= len(removed_ids[3]) <= 130
    decoded = result.select("doc_id", decode_pieces("piece_ids", piece_model))
    assert_same_rows(decoded, [(doc_id, texts[doc_id]) for doc_id in kept_ids[4]])

    files = set((tmp_path / "out").rglob("*"))
    assert corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).count() == len(kept_ids[4])
    assert set((tmp_path / "out").rglob("*")) == files


@pytest.mark.parametrize(
    "job",
    [jobs.document_secrets, jobs.source_mixture, jobs.documents_without_boilerplate],
)
def test_native_operators_avoid_python_udfs_and_cartesian_joins(
    spark, test_data, job, capsys
):
    job(spark, str(test_data / "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "RDD", "Cartesian", "NestedLoop")
        if node in plan
    ]
