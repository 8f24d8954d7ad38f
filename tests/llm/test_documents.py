from pyspark.sql.functions import col, lit

from rillet.llm.documents import filter_documents, row_key, sample_per_class
from tests.helpers import assert_same_rows, to_sorted_rows
from tests.llm.corpora import create_documents_df


def test_filters_on_composite_key_of_id_and_text(spark, nothing_fits_a_broadcast):
    expected_rows = [(1, "stays"), (1, "stays"), (None, "stays"), (2, None)]
    docs = create_documents_df(spark, [*expected_rows, (1, "goes"), (None, "goes")])
    keys_to_drop = docs.filter("text = 'goes'").select(row_key())
    filtered_df = filter_documents(docs, keys_to_drop, lit(False))
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df, create_documents_df(spark, expected_rows))


def test_sample_is_bounded_keeps_rare_classes_and_is_partition_independent(spark):
    df = spark.range(20_003).selectExpr("id", "if(id < 3, 'rare', 'common') AS kind")
    sample_a, sample_b = (
        sample_per_class(df.repartition(n), "kind", col("id"), 50) for n in (2, 7)
    )
    assert to_sorted_rows(sample_a) == to_sorted_rows(sample_b)
    class_counts = sample_a.groupBy("kind", "class_size").count()
    assert_same_rows(class_counts, [("rare", 3, 3), ("common", 20_000, 50)])
