"""Tests for Arrow batch size limits and processing that spans multiple batches."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from sunledger.llm import shingles
from sunledger.llm.batches import MAX_BATCH_BYTES_KEY, SLICE_BYTES, limit_batch_bytes
from tests.support import collect_sorted


def test_limits_batch_bytes_without_splitting_oversized_text(spark):
    def get_text_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"sizes": [pc.binary_length(batch["text"]).to_pylist()]}
            )

    session = spark.newSession()
    limit_batch_bytes(session)
    text_expr = f"repeat('x', if(id = 500, {3 * SLICE_BYTES}, 10000)) AS text"
    texts = session.range(0, 1000, 1, 1).selectExpr(text_expr)
    batches = [
        row.sizes
        for row in texts.mapInArrow(get_text_sizes, "sizes array<long>").collect()
    ]
    assert sorted(sum(batches, [])) == [10_000] * 999 + [3 * SLICE_BYTES]
    assert all(sum(sizes[:-1]) < SLICE_BYTES for sizes in batches)


def test_preserves_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    limit_batch_bytes(session)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "32m"


@pytest.mark.parametrize("postings_per_bucket", [16, 1 << 20])
def test_counts_duplicates_once_across_single_row_batches(
    spark, monkeypatch, postings_per_bucket
):
    monkeypatch.setattr(shingles, "_POSTINGS_PER_BUCKET", postings_per_bucket)
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, 1)
    shingler = shingles.make_shingler(1)

    def extract_tag_and_shingles(text):
        return len(text.split()), shingler(text)

    text_expr = "binary(array_join(sequence(1, int(100 + id % 2 * 50)), ' '))"
    duplicates = session.range(0, 12, 1, 6).selectExpr(text_expr)
    no_hot_shingles = shingles.HotShingles([], [], [])
    shared_counts = shingles.count_shared_shingles(
        duplicates, extract_tag_and_shingles, 250, no_hot_shingles
    )
    totals = shared_counts.groupBy("tag", "holders", "leader").sum("shingles")
    assert collect_sorted(totals) == [(100, 2, 100, 100), (150, 2, 100, 100)]
