"""Corpus pipeline tests. The "toxic" word is a harmless placeholder."""

from hashlib import sha256

import pytest

import corpus_pipeline
from rillet.plans.small import create_small_df
from rillet.storage.versioned import VersionedTable
from tests.helpers import assert_same_rows
from tests.llm.corpora import create_documents_df, prose

ITEM = prose(1001, 30)
ORIGINAL = prose(1002, 20_000)
CLEAN_ROWS = [
    *[(index, prose(index, 50)) for index in range(60)],
    (0, "another text under a used id"),
    (None, prose(1003, 50)),
    (201, None),
    (203, "an exact copy"),
    (204, ORIGINAL),
]
DROPPED_ROWS_BY_STAGE = {
    "toxicity": [(index, f"yuck {prose(index, 50)} yuck") for index in range(100, 120)],
    "exact_dedup": [(200, ""), (202, "An EXACT copy"), CLEAN_ROWS[1]],
    "simhash_near_dedup": [
        (205, ORIGINAL + " more"),
        (206, ORIGINAL.replace(" ", "\n")),
    ],
    "benchmark_decontamination": [(207, f"{prose(1004, 80)} {ITEM}.")],
}


def write_tables(spark, data_dir, rows):
    label_rows = [
        *[(index, 0) for index in range(50)],
        *[(index, 1) for index in range(100, 115)],
    ]
    tables = {
        "documents": create_documents_df(spark, rows),
        "labels": create_small_df(
            spark, [*label_rows, (None, None)], "doc_id long, toxic int"
        ),
        "benchmark": create_small_df(
            spark, [(1, ITEM), (None, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")


def test_stages_drop_expected_rows_and_are_skipped_on_rerun(spark, folder, monkeypatch):
    dropped_per_stage = list(DROPPED_ROWS_BY_STAGE.values())
    write_tables(spark, folder, sum(dropped_per_stage, CLEAN_ROWS))
    tokens_df = corpus_pipeline.run(spark, folder, f"{folder}/work")

    for stage_number, name in enumerate(DROPPED_ROWS_BY_STAGE, start=1):
        expected_df = create_documents_df(
            spark, sum(dropped_per_stage[stage_number:], CLEAN_ROWS)
        )
        stage_df = VersionedTable(spark, f"{folder}/work/{name}").read()
        assert stage_df.columns == expected_df.columns
        assert_same_rows(stage_df, expected_df)
    digests = [
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in CLEAN_ROWS
    ]
    assert_same_rows(tokens_df.select("doc_id", "decoded_sha256"), digests)

    failing_stages = [
        (name, lambda *_: pytest.fail("ran again"))
        for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert corpus_pipeline.run(spark, folder, f"{folder}/work").count() == len(
        CLEAN_ROWS
    )


def test_pipeline_handles_empty_input(spark, folder):
    write_tables(spark, folder, [])
    assert corpus_pipeline.run(spark, folder).count() == 0


@pytest.mark.parametrize("chosen", [None, "16m"])
def test_tokenize_uses_small_arrow_batches_unless_configured(spark, folder, chosen):
    session = spark.newSession()
    config_key = corpus_pipeline.ARROW_BATCH_SETTING
    if chosen:
        session.conf.set(config_key, chosen)
    corpus_pipeline.tokenize(
        session, create_documents_df(session, [(1, "a text")]), folder
    )
    assert session.conf.get(config_key, None) == (
        chosen or corpus_pipeline.SMALL_ARROW_BATCH
    )
