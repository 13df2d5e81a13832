from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pawledger.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support.compare import assert_same_rows, collect_sorted_rows

TEXTS = ["a b", "a b", "a  b", "A b", None, "", "é", "é", "a b"]


@pytest.mark.parametrize(
    "content_hash", [F.md5, F.length], ids=["sound hash", "colliding hash"]
)
def test_only_byte_identical_texts_are_duplicates(docs_of, content_hash):
    marked_df = mark_exact_duplicates(docs_of(TEXTS), content_hash=content_hash)
    assert collect_sorted_rows(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (0, 0, 3, True),
        (1, 0, 3, False),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (4, 4, 2, True),
        (5, 4, 2, False),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (8, 0, 3, False),
    ]
    deduplicated_df = drop_exact_duplicates(docs_of(TEXTS), content_hash=content_hash)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (doc_id, TEXTS[doc_id]) for doc_id in (0, 2, 3, 4, 6, 7)
    ]


def test_keeps_largest_id_when_requested(docs_of):
    expected = [(2,), (3,), (5,), (6,), (7,), (8,)]
    assert (
        collect_sorted_rows(
            mark_exact_duplicates(docs_of(TEXTS), "largest").filter("kept"), "doc_id"
        )
        == expected
    )
    assert (
        collect_sorted_rows(drop_exact_duplicates(docs_of(TEXTS), "largest"), "doc_id")
        == expected
    )


def test_skewed_duplicate_group_is_not_split(spark_at_scale):
    docs = spark_at_scale.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'same', string(id)) AS text"
    )
    group_sizes = mark_exact_duplicates(docs).groupBy("group_size", "kept").count()
    assert collect_sorted_rows(group_sizes) == [
        (1, True, 6000),
        (3000, False, 2999),
        (3000, True, 1),
    ]


def test_edge_case_rows(odd_docs):
    def build_expected_row(doc_id, text):
        group_ids = [row[0] for row in EDGE_CASE_ROWS if (row[1] or "") == (text or "")]
        keep_id = min(
            (member_id for member_id in group_ids if member_id is not None),
            default=None,
        )
        return doc_id, keep_id, len(group_ids), doc_id == keep_id, "own"

    actual = collect_sorted_rows(
        mark_exact_duplicates(odd_docs),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "hash",
    )
    assert_same_rows(actual, [build_expected_row(*row[:2]) for row in EDGE_CASE_ROWS])
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        None,
        -6,
        1,
        3,
        4,
        4,
        7,
        8,
        2**62,
    ]


def test_empty_input(no_docs):
    assert mark_exact_duplicates(no_docs).isEmpty()
