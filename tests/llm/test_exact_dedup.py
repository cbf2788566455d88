"""Test radix-partitioned exact deduplication against grouping by the full text."""

from collections import Counter, defaultdict

from pyspark.sql.functions import col, concat, concat_ws, lit, sha2

from tests.comparison import bag
from tests.llm.corpus import (
    CLASHING_NAMES,
    make_edge_case_docs,
    create_docs_df,
    with_clashing_columns,
)
from tests.work_done import work_of
from tillhouse.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tillhouse.sources.scratch import materialize


def brute_force_exact_dedup(docs):
    groups = defaultdict(list)
    for doc in docs:
        groups[doc[1] or ""].append(doc)
    results = Counter()
    for group in groups.values():
        group.sort(key=lambda doc: (doc[0] is not None, doc[0] or 0), reverse=True)
        results.update(
            (*doc, group[0][0], len(group), rank == 0) for rank, doc in enumerate(group)
        )
    return results


def test_duplicate_groups_match_brute_force(spark, as_if_large):
    docs = make_edge_case_docs() + [
        (2000 + n, "a text that a third of the rows hold") for n in range(90)
    ]
    marked_df = mark_exact_duplicates(create_docs_df(spark, docs), first_digit_bytes=2)
    assert bag(marked_df) == brute_force_exact_dedup(docs)


def test_distinguishes_long_texts_differing_only_in_last_byte(spark):
    prefix = "x" * 300_000
    docs = [
        (1, prefix + "a"),
        (2, prefix + "b"),
        (3, prefix + "a"),
        (4, prefix),
        (5, prefix + "\0"),
    ]
    marked_df = mark_exact_duplicates(create_docs_df(spark, docs), columns=["doc_id"])
    assert sorted(bag(marked_df)) == [
        (1, 3, 2, False),
        (2, 2, 1, True),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]


def test_clashing_columns_are_preserved_by_drop_and_overwritten_by_mark(spark):
    docs_df = with_clashing_columns(
        create_docs_df(spark, [(1, "a"), (2, "a"), (2, "a"), (3, None)])
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert bag(deduped_df) == Counter(
        [(2, "a", *CLASHING_NAMES), (3, None, *CLASHING_NAMES)]
    )
    assert bag(mark_exact_duplicates(docs_df).select("keep_id")) == {(2,): 3, (3,): 1}


def test_unique_texts_are_not_shuffled(spark, as_if_large, tmp_path):
    # Synthetic, incompressible texts of 4,096 hex digits each. Twenty occur twice.
    seed = col("id") % 980
    digests = [sha2(concat_ws("-", seed, lit(n)), 512) for n in range(32)]
    docs_df = materialize(
        spark.range(1000).select("id", concat(*digests)).toDF("doc_id", "text")
    )

    def deduplicate() -> None:
        assert bag(drop_exact_duplicates(docs_df)) == bag(
            docs_df.filter("doc_id >= 20")
        )

    assert 0 < work_of(spark, tmp_path, deduplicate).shuffled_bytes < 1000 * 4096 / 3


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(create_docs_df(spark, [])).collect() == []
