"""The corpus pipeline's packed output reflects the result of every stage."""

from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dinemart.llm.queries import BYTE_LEVEL_TOKENIZER, read_corpus, tokenizer_file
from tests.comparing import assert_same_rows
from tests.llm.texts import make_df, make_prose

# The credential and the corrupted texts are synthetic test data.
TEXT_WITH_SECRET = f"{make_prose(900, 200)} token = madeupvalue12"


def test_pipeline_filters_deduplicates_masks_and_packs_documents(
    spark, documents, tmp_path
):
    clean = [
        *((n, make_prose(n, 200)) for n in range(40)),
        (40, make_prose(40, 5000)),
        (None, make_prose(41, 200)),
    ]
    low_quality = [
        (100 + n, make_prose(100 + n, 200).upper().replace(" ", "?! "))
        for n in range(40)
    ]
    duplicates = [clean[0], (200, clean[1][1]), (201, f"{clean[40][1]} more")]
    rows = [
        *clean,
        *low_quality,
        *duplicates,
        (300, TEXT_WITH_SECRET),
        (301, None),
        (302, ""),
    ]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, 1) for n in range(30)] + [(100 + n, 0) for n in range(30)]
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    ids_by_doc = {}
    for row in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_LEVEL_TOKENIZER))
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert texts == {
        **dict(clean),
        300: TEXT_WITH_SECRET.replace("madeupvalue12", "<redacted>"),
    }


def test_masking_updates_n_chars_only_for_modified_texts(spark, documents, small):
    docs_df = documents([(1, TEXT_WITH_SECRET), (2, "clean"), (3, None)]).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    masked_df = corpus_pipeline.mask_secrets(spark, docs_df, small)
    assert masked_df.dtypes == docs_df.dtypes
    assert_same_rows(
        masked_df.select("doc_id", "n_chars"),
        [(1, len(TEXT_WITH_SECRET) - 3), (2, None), (3, None)],
    )


def test_only_final_stage_checkpoint_is_retained(spark, small, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("keep_all", lambda spark, docs, location: docs)] * 3,
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("step-*"))
    assert_same_rows(
        corpus_pipeline.run(spark, small), read_corpus(spark, small).collect()
    )
    assert len(set(checkpoint_dir.glob("step-*")) - checkpoints_before) == 1


def test_every_stage_handles_empty_input(spark, documents, small):
    assert all(
        stage(spark, documents([]), small).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
