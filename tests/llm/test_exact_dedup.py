import re

import pytest
from pyspark.sql.functions import length

from cohortcast.llm.exact_dedup import ExactDedupStream, sha256
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import collect_sorted, stopping_before

FIRST_BATCH = [
    (5, "a  b"),
    (6, "a\tb"),
    (7, "a c"),
    (8, None),
    (9, " a b"),
    (9, " a b"),
    (20, random_text(1, 50_000)),
]
SECOND_BATCH = [
    (1, "a \r\nb"),
    (2, "a c"),
    (3, "A b"),
    (10, ""),
    (None, "a b"),
    (None, "alone"),
    (21, random_text(1, 50_000)),
]
HOT_KEY_ROWS = [(key, "hot") for key in range(100, 500)]


def expected(rows):
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows]
    for (doc_id, _), text in zip(rows, texts):
        group = [
            other_id
            for (other_id, _), other_text in zip(rows, texts)
            if other_text == text
        ]
        keep_id = min(
            (other_id for other_id in group if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group), doc_id == keep_id


def colliding(text):
    return length(text).cast("string")


@pytest.mark.parametrize("digest", [sha256, colliding])
def test_groups_are_exact_across_batches_restarts_and_hash_collisions(
    spark, folder, digest
):
    input_path = f"{folder}/in box+100%"

    def create_stream():
        return ExactDedupStream(spark, input_path, f"{folder}/job", digest=digest)

    with_clashing_columns(documents(spark, FIRST_BATCH)).write.parquet(input_path)
    create_stream().catch_up()
    with_clashing_columns(documents(spark, SECOND_BATCH + HOT_KEY_ROWS)).write.parquet(
        input_path, mode="append"
    )
    with stopping_before("sightings"):
        create_stream().catch_up()
    groups = collect_sorted(
        create_stream().catch_up(), "doc_id", "keep_id", "group_size", "kept"
    )
    assert sorted(groups, key=str) == sorted(
        expected(FIRST_BATCH + SECOND_BATCH + HOT_KEY_ROWS), key=str
    )


def test_empty_input_file_produces_no_groups(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/inbox")
    assert (
        ExactDedupStream(spark, f"{folder}/inbox", f"{folder}/job").catch_up().isEmpty()
    )
