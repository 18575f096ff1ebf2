import pytest

from spark_filesets.llm.id_sets import IdSet
from spark_filesets.llm.near_duplicates import drop_near_duplicates
from spark_filesets.session import session_settings
from tests.llm.corpus import DOCS_SCHEMA, with_clashing_columns
from tests.support import assert_same_rows, make_df

MEMBER_IDS = range(-3000, 3000, 10)
ROWS = [
    (doc_id, f"text {doc_id}", "clash")
    for doc_id in (*range(-3000, 3000), None, None, 10, 11)
]
ROOM_FOR_IDS = "1000000"
ROOM_FOR_A_BITMAP = "8192"
NO_ROOM = "0"


def split_by_membership(spark):
    df = with_clashing_columns(
        make_df(spark, ROWS, "doc_id int, text string, member string")
    )
    ids = IdSet(
        make_df(spark, [(doc_id,) for doc_id in (*MEMBER_IDS, None)], "doc_id bigint")
    )
    return df, ids.among(df), ids.others(df)


def run_and_count_shuffled_rows(df):
    """Execute a query and return the number of shuffle records written. It must have been planned with AQE disabled."""

    def count_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            count_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("room", [ROOM_FOR_IDS, ROOM_FOR_A_BITMAP, NO_ROOM])
def test_membership_split_is_exact_at_any_broadcast_threshold(spark, room):
    with session_settings(spark, {"spark.filesets.broadcastBytes": room}):
        df, matched_df, unmatched_df = split_by_membership(spark)
    assert matched_df.dtypes == unmatched_df.dtypes == df.dtypes
    assert_same_rows(
        [row[:3] for row in matched_df.collect()],
        [row for row in ROWS if row[0] in MEMBER_IDS],
    )
    assert_same_rows(
        [row[:3] for row in unmatched_df.collect()],
        [row for row in ROWS if row[0] not in MEMBER_IDS],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "room, most", [(ROOM_FOR_IDS, 0), (ROOM_FOR_A_BITMAP, 2.2 * len(MEMBER_IDS))]
)
def test_shuffles_few_records_beyond_ids_and_matching_rows(spark, room, most):
    with session_settings(
        spark,
        {"spark.filesets.broadcastBytes": room, "spark.sql.adaptive.enabled": "false"},
    ):
        _, matched_df, unmatched_df = split_by_membership(spark)
        assert (
            most / 2 <= run_and_count_shuffled_rows(matched_df) <= most
            and most / 2 <= run_and_count_shuffled_rows(unmatched_df) <= most
        )


def test_drops_near_duplicates_and_duplicate_ids_with_bitmap_filter(spark):
    def make_text(doc_id):
        return " ".join(f"w{doc_id % 300}x{n}" for n in range(40 + doc_id // 300))

    docs = make_df(
        spark,
        [(doc_id, make_text(doc_id)) for doc_id in (*range(600), *range(100, 400))],
        DOCS_SCHEMA,
    )
    with session_settings(spark, {"spark.filesets.broadcastBytes": ROOM_FOR_A_BITMAP}):
        assert_same_rows(
            drop_near_duplicates(docs).collect(),
            [(doc_id, make_text(doc_id)) for doc_id in range(300)],
        )
