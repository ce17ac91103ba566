"""Test each stage of the corpus pipeline. The toxic text and the password are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from crowdgauge.sources.scratch import materialize
from crowdgauge.sources.tables import read_table
from tests.llm.brute_force import make_bpe_encoder
from tests.llm.corpus import make_edge_case_rows, generate_text, write_corpus

TOXIC_DOCUMENT = (20, generate_text(20, 100) + ". You worthless idiot!")
ORIGINAL = (21, generate_text(21, 200))
NEAR_COPY = (22, generate_text(21, 200) + " and more")
LEAK = (23, "log in with password=n0t-r3al-1")
MASKED = (23, "log in with password=[REDACTED]")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, ranks):
    rows = [*make_edge_case_rows(), TOXIC_DOCUMENT, ORIGINAL, NEAR_COPY, LEAK]
    data_dir = write_corpus(tmp_path, rows)
    docs_df = read_table(spark, data_dir, "documents")
    input_dtypes, outputs = docs_df.dtypes, {}
    conflicting_cols = {
        name: F.lit("clash")
        for name in ("score", "kept", "before", "rate", "token_ids")
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(
            stage(spark, docs_df.withColumns(conflicting_cols), data_dir)
        )
        assert (
            docs_df.dtypes == input_dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        outputs[name] = Counter(row[:2] for row in docs_df.collect())

    assert outputs["toxicity"] == Counter(rows) - Counter([TOXIC_DOCUMENT])
    duplicates = outputs["toxicity"] - outputs["near_dedup"]
    assert sorted(doc_id for doc_id, _ in duplicates.elements()) == [5, 7, 9, 22]
    assert outputs["secrets"] == outputs["near_dedup"] - Counter([LEAK]) + Counter(
        [MASKED]
    )
    assert (
        set(outputs["mixing"]) <= set(outputs["secrets"])
        and max(outputs["mixing"].values()) == 3
    )

    tokens_df = corpus_pipeline.tokenize(
        spark, docs_df.withColumns(conflicting_cols), data_dir
    )
    actual = Counter(
        (row.doc_id, *row.token_ids) for row in tokens_df.filter("round_trip").collect()
    )
    reference_encode = make_bpe_encoder(ranks)
    assert actual == Counter(
        (i, *reference_encode(text or "")) for i, text in outputs["mixing"].elements()
    )


def test_empty_corpus_returns_no_rows(spark, bare_dir):
    assert corpus_pipeline.run(spark, bare_dir).collect() == []
