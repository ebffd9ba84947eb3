import corpus_pipeline
from rollcall.workspace import materialize
from tests.comparing import collect_rows
from tests.llm.corpora import make_corpus, read_table_rows


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(spark, datasets):
    data_dir = datasets["sample"]
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_table_rows(data_dir, "labels", "doc_id", "quality")
        if quality
    }
    items = [text for (text,) in read_table_rows(data_dir, "benchmark", "text")]
    texts, seen_lines = [], set()
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        lines = text.split("\n")
        is_clean = len(set(lines) - seen_lines) == len(lines) >= 5 and not any(
            item[:40] in text for item in items
        )
        if doc_id in high_quality_ids and is_clean and len(text) > 2_000:
            texts.append(text)
            seen_lines.update(lines)

    # Inject synthetic cases: junk, an exact duplicate, a repeated passage, a reflowed near-duplicate and a benchmark leak.
    clean = [(n, text, f"source {n % 3}") for n, text in enumerate(texts[2:20])] + [
        (None, texts[20], None)
    ]
    passage = "\n".join(texts[3].split("\n")[:4])
    injected = [
        (100, "BUY!! NOW!! " * 80),
        (101, texts[2]),
        (102, f"{texts[0]}\n{passage}"),
    ]
    injected += [
        (103, texts[4].replace("\n", " ") + " Too."),
        (104, f"{texts[1]} {items[0]}"),
    ]
    docs = make_corpus(spark, [*clean, clean[0], *injected])

    results = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        results.append(dict(collect_rows(docs.select("doc_id", "text"))))
    assert [
        sorted(set(dict(injected)) - set(stage_output)) for stage_output in results
    ] == [
        [100],
        [100, 101],
        [100, 101, 103],
        [100, 101, 103, 104],
    ]
    assert results[-1] == {doc_id: text for doc_id, text, _ in clean} | {102: texts[0]}
    assert docs.count() == len(results[-1])
    assert set(
        collect_rows(
            corpus_pipeline.mix(spark, docs, data_dir).select("doc_id", "text")
        )
    ) <= set(results[-1].items())


def test_stages_handle_empty_corpus(spark, datasets):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_corpus(spark, []), datasets["sample"]).isEmpty()


def test_run_returns_deduplicated_and_decontaminated_documents(spark, datasets):
    mixed_df = corpus_pipeline.run(spark, datasets["sample"])
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "copy_no",
    ]
    rows = mixed_df.collect()
    texts = [row.text for row in rows if row.copy_no == 1]
    assert {row.copy_no for row in rows} == {1, 2, 3}
    assert len(set(texts)) == len(texts) > 300
    assert all(row.n_chars == len(row.text) for row in rows)
    assert not any(
        item in text
        for (item,) in read_table_rows(datasets["sample"], "benchmark", "text")
        for text in texts
    )
