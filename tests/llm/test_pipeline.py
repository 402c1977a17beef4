"""End-to-end pipeline tests on a corpus with one injected case per stage. The toxic text is synthetic."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import generate_text, write_corpus
from tillhouse.llm.corpus import DOCUMENT_COLUMNS, read_table
from tillhouse.operators.placement import materialize

FOOTER = generate_text("footer", 9)
QUESTION = generate_text("question", 15)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 80) for doc_id in range(100)} | {
        100: None,
        101: "",
        102: generate_text("long", 60_000),
    }
    toxic = {
        doc_id: f"{generate_text(doc_id, 80)} you stupid idiot"
        for doc_id in range(200, 240)
    }
    with_footer = {
        doc_id: f"{generate_text(doc_id, 80)}\n{FOOTER}" for doc_id in (300, 301)
    }
    injected = {
        400: clean[1],
        401: f"{clean[2]} indeed",
        402: f"{generate_text(402, 80)} {QUESTION}",
    }
    texts = [
        *(clean | toxic | with_footer | injected).items(),
        (0, clean[0]),
        (None, clean[3]),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in texts
        ],
        labels=[
            (doc_id, None, int(doc_id in toxic))
            for doc_id in [*range(90), *range(200, 235)]
        ],
        benchmark=[(1, QUESTION)],
    )

    docs_df = read_table(spark, corpus_dir, "documents")
    snapshots = [{row.doc_id: row for row in docs_df.collect()}]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.columns == list(DOCUMENT_COLUMNS)
        docs_df = materialize(
            stage(
                spark,
                docs_df.withColumns(dict.fromkeys(["score", "removed"], F.lit("mine"))),
                corpus_dir,
            )
        )
        snapshots.append({row.doc_id: row for row in docs_df.collect()})
    dropped_ids = [
        before.keys() - after.keys() for before, after in zip(snapshots, snapshots[1:])
    ]
    assert dropped_ids == [set(toxic), {400}, {401}, {402}, set()]
    changed_rows = [
        (row.doc_id, row.text, row.n_chars)
        for row in snapshots[4].values()
        if row != snapshots[0][row.doc_id]
    ]
    assert changed_rows == [(301, generate_text(301, 80), len(generate_text(301, 80)))]


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
