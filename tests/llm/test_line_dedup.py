import random
from pathlib import Path

import pyarrow.parquet as pq

from cohortcast.llm.line_dedup import LineIndex, LineIndexConfig, deduplicate_lines
from tests.llm.support import (
    ascii_lower,
    assert_clashing_columns_preserved,
    documents,
    random_text,
    uses_python_workers,
    with_clashing_columns,
)
from tests.support import collect_sorted, stopping_before

LINES = [
    "A same line",
    " a SAME line\r",
    "É same line",
    "é same line",
    "É SAME LINE",
    "ten  chars",
    "nine char",
]


def brute_force_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for line in text.split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id is None
            or len(normalize(line)) < 10
            or first_doc_ids[normalize(line)] == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def test_keeps_duplicate_lines_only_in_first_document(spark):
    rng = random.Random(1)
    long_text = "\n".join(random_text(seed, 4) for seed in range(5000))
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choices([*LINES, "", "😀" * 9, random_text(doc_id % 30, 3)], k=4)
            ),
        )
        for doc_id in range(-20, 100)
    ]
    rows += [*rows[:2], rows[50], (200, None), (201, ""), (None, LINES[0])]
    rows += [(202, long_text), (203, f"new\n{long_text}")]
    deduped_df = deduplicate_lines(with_clashing_columns(documents(spark, rows)))
    actual = collect_sorted(deduped_df, "doc_id", "text", "n_lines", "n_dropped")
    assert sorted(actual, key=str) == sorted(brute_force_dedup(rows), key=str)
    assert_clashing_columns_preserved(deduped_df)
    assert not uses_python_workers(deduped_df)


def test_index_compacts_runs_by_level_and_recovers_from_interruption(spark, folder):
    def add_batch(batch_id):
        batch_df = documents(
            spark,
            [
                (
                    10 - batch_id,
                    f"the common line\nline number {batch_id}\nline number {batch_id - 1}",
                )
            ],
        )
        index = LineIndex(spark, f"{folder}/index", LineIndexConfig(runs_per_level=2))
        return collect_sorted(index.add(str(batch_id), batch_df), "text")

    add_batch(0)
    with stopping_before("index"):
        add_batch(1)
    assert [add_batch(batch_id) for batch_id in (1, 2, 3, 4, 1)] == [
        [(f"line number {batch_id}",)] for batch_id in (1, 2, 3, 4, 1)
    ]
    levels = LineIndex(spark, f"{folder}/index").runs_by_level()
    assert list(map(len, levels)) == [1, 0, 1]
    buckets = [
        pq.read_table(file)["hash"].to_pylist()
        for file in Path(levels[2][0]).glob("*.parquet")
    ]
    assert all(hashes == sorted(hashes) for hashes in buckets)
    assert sum(map(len, buckets)) == 6


def test_empty_input_returns_empty_result(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()
