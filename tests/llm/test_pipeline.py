"""Test the corpus pipeline stages on injected rows, edge cases and empty input."""

import pytest

import corpus_pipeline
from tests.llm.support import corpus, generate_text, read_table_rows
from tillbook.storage.scratch import materialize

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"


def test_each_stage_handles_its_injected_rows(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    (item,) = read_table_rows(data_dir, "benchmark", "text")[0]
    # The insults and the email address are synthetic test data.
    texts = {n: generate_text(n, 80) for n in range(100, 200)} | {
        1: f"{generate_text(1, 40)} you stupid idiot. What a worthless moron.",
        200: generate_text(100, 80).replace(" ", "  "),
        2: f"{generate_text(2, 70)}\n{item}\n{generate_text(3, 70)}",
        3: f"{generate_text(4, 40)} someone@example.org {generate_text(5, 40)}",
        4: None,
        5: "",
        6: generate_text(6, 100_000),
        None: generate_text(7, 80),
    }
    rows = [
        (n, text, n and "xx", n and f"s{n % 2}", text and len(text) or None)
        for n, text in texts.items()
    ]
    docs = input_docs = corpus(spark, [*rows, rows[1]], EXTRA_COLUMNS_DDL)
    ids_by_stage = [[row[0] for row in [*rows, rows[1]]]]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        ids_by_stage.append([row.doc_id for row in docs.collect()])
    assert [
        set(before) - set(after)
        for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{1}, {5, 200}, {2}, set()]
    assert len(ids_by_stage[-1]) == len(set(ids_by_stage[-1]))

    changed = [row for row in docs.collect() if row.text != texts[row.doc_id]]
    assert [
        (row.doc_id, "@" in row.text, row.n_chars - len(row.text)) for row in changed
    ] == [(3, False, 0)]
    sample = corpus_pipeline.STAGES[-1][1](
        spark, docs.filter("doc_id != 6"), data_dir
    ).collect()
    assert 30 < len(sample) < 70 and {row.doc_id for row in sample} < set(
        ids_by_stage[-1]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, data_dirs, name, stage):
    assert (
        stage(
            spark, corpus(spark, [], EXTRA_COLUMNS_DDL), data_dirs["sf0.001"]
        ).collect()
        == []
    )


def test_end_to_end_run_produces_clean_sample(spark, data_dirs):
    texts = [
        row.text for row in corpus_pipeline.run(spark, data_dirs["sf0.001"]).collect()
    ]
    items = [
        item for (item,) in read_table_rows(data_dirs["sf0.001"], "benchmark", "text")
    ]
    assert 50 < len(texts) == len(set(texts)) < 150
    assert not any("@" in text or any(item in text for item in items) for text in texts)
