"""Tests that training samples are capped in size and independent of row order."""

from collections import Counter

from pyspark.sql.functions import expr

from tallyhouse.llm.sampling import sample_texts_by_label, sample_texts
from tests.llm.builders import documents, collect_tuples


def test_caps_frequent_label_and_keeps_all_rows_of_rare_label(spark):
    docs_df = documents(spark, *map(str, range(2000)))
    labels_df = docs_df.select(
        "doc_id",
        expr(
            "CASE WHEN doc_id < 5 THEN 'rare' WHEN doc_id > 9 THEN 'usual' END AS label"
        ),
    )
    sample = collect_tuples(sample_texts_by_label(docs_df, labels_df, per_label=50))
    assert Counter(label for label, _ in sample) == {"rare": 5, "usual": 50}
    assert (
        collect_tuples(
            sample_texts_by_label(
                docs_df.repartition(5), labels_df.repartition(3), per_label=50
            )
        )
        == sample
    )


def test_caps_unlabelled_sample_size(spark):
    assert [
        sample_texts(documents(spark, *map(str, range(num_rows))), 50).count()
        for num_rows in (0, 7, 2000)
    ] == [0, 7, 50]
