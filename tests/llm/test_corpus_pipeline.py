from pathlib import Path

import corpus_pipeline
from cohortcast.llm.queries import SHARDS, read_table
from tests.llm.support import replace_random_words
from tests.support import connect_duckdb, collect_sorted


def test_drops_injected_bad_documents_and_shards_clean_ones(
    spark, sample_tables, tmp_path, monkeypatch
):
    conn = connect_duckdb(sample_tables)
    query = "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND n_chars > 4000 ORDER BY doc_id"
    (text,), (item,) = (
        conn.sql(query).fetchall()[0],
        conn.sql("SELECT text FROM benchmark").fetchall()[0],
    )
    # Derive four documents from a sample text: clean, near-duplicate, benchmark-contaminated and low-quality.
    clean = " ".join(text.split(" ")[::-1])
    filler = " ".join(text.split(" ")[::2])
    injected = {
        -4: clean,
        -3: replace_random_words(clean, 3, 0),
        -2: f"{filler}\n{item}",
        -1: text.upper().replace(" ", "!! "),
    }
    corpus_df = read_table(spark, sample_tables, "documents")
    rows = [
        (doc_id, doc_text, "en", "planted", len(doc_text))
        for doc_id, doc_text in injected.items()
    ]
    injected_df = spark.createDataFrame(rows, corpus_df.schema)
    corpus_df.union(injected_df).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(Path(sample_tables, name))

    input_ids_by_stage = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.dtypes == corpus_df.dtypes
            input_ids_by_stage[name] = [
                doc_id
                for (doc_id,) in collect_sorted(docs.filter("doc_id < 0"), "doc_id")
            ]
            return stage(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    sharded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert list(input_ids_by_stage.values()) == [
        [-4, -3, -2, -1],
        [-4, -3, -2],
        [-4, -2],
        [-4],
        [-4] * 3,
    ]
    assert sharded_df.select("shard").distinct().count() == SHARDS
    assert (
        sharded_df.select("shard", "slot").distinct().count()
        == sharded_df.count()
        > corpus_df.count() / 2
    )
