import pytest

from dialhouse.llm.documents import join_on_unique_key, row_key, filter_by_row_keys
from dialhouse.sources.scratch import materialize
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, get_executed_plan, collect_multiset

LISTED_ROWS = [(None, "no id"), (1, None), (2, "twice"), (2, "twice")]
UNLISTED_ROWS = [(2, "another text"), *((doc_id, "plain") for doc_id in range(3, 200))]


@pytest.mark.parametrize(
    "how, expected", [("left_semi", LISTED_ROWS), ("left_anti", UNLISTED_ROWS)]
)
def test_filters_documents_by_id_and_text(either_spark, make_table, how, expected):
    docs_df = with_conflicting_columns(
        make_table("documents", LISTED_ROWS + UNLISTED_ROWS, either_spark)
    )
    keys_df = make_table("documents", LISTED_ROWS, either_spark).select(row_key())
    assert collect_multiset(
        filter_by_row_keys(docs_df, keys_df, how), "doc_id", "text"
    ) == to_multiset(expected)


def test_unmatched_rows_are_filtered_before_shuffle(shuffling_spark, make_table):
    texts_df = make_table(
        "documents", LISTED_ROWS + UNLISTED_ROWS, shuffling_spark
    ).select(row_key(), "text")
    keys_df = materialize(texts_df.filter("text = 'no id'").select("row_key"), "wanted")
    plan = get_executed_plan(join_on_unique_key(texts_df, keys_df, "row_key"))
    assert (
        plan.index("Exchange hashpartitioning(row_key")
        < plan.index("LeftSemi")
        < plan.index("FileScan")
    )
