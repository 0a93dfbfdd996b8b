"""Benchmark contamination detection using phrase search over an index of the training documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.corpus import assign_doc_keys, drop_by_keys
from orderloom.llm.postings import build_keyed_index, get_indexed_documents, search


def measure_contamination(
    index_df: DataFrame, benchmark_df: DataFrame, window: int = 10, slop: int = 1
) -> DataFrame:
    """Return one row per indexed document, measuring its overlap with ``benchmark_df`` (``item_id``, ``text``).

    ``n_hit`` counts how many of its ``n_words`` are covered by an exact match of ``window`` consecutive words of
    an item, or of an entire shorter item. ``items`` lists the sorted ids of those items, and any exact match
    sets ``contaminated``. ``n_near`` counts words covered only by proximity matches, which suggest lightly
    edited quotes and are left for review.

    Documents with no words never match. Items with a null id count toward matches but are omitted from
    ``items``, and duplicate ids are listed once. An empty benchmark produces no matches.
    """
    span = F.struct("start", "end")
    hits_df = (
        search(index_df, benchmark_df, window, slop)
        .groupBy("key")
        .agg(
            _count_covered_words(F.collect_set(F.when(F.col("exact"), span))).alias(
                "n_hit"
            ),
            _count_covered_words(F.collect_set(span)).alias("n_matched"),
            F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias(
                "items"
            ),
        )
    )
    return (
        get_indexed_documents(index_df)
        .join(hits_df, "key", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(items, array()) AS items",
            "coalesce(n_hit > 0, false) AS contaminated",
            "coalesce(n_matched - n_hit, 0) AS n_near",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows that :func:`measure_contamination` would flag as contaminated, preserving all columns.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    corpus_df = assign_doc_keys(docs)
    # Use a single item id so that an instruction prefix shared by thousands of items matches a document only once.
    queries_df = benchmark_df.select(F.lit(0).alias("item_id"), "text")
    return drop_by_keys(
        corpus_df,
        search(build_keyed_index(corpus_df), queries_df, window)
        .select("key")
        .distinct(),
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of a document's spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reached, span.end)
        covered = acc.covered + max_end - F.greatest(acc.reached, span.start)
        return F.struct(covered.alias("covered"), max_end.alias("reached"))

    initial_value = F.expr("named_struct('covered', 0L, 'reached', 0L)")
    return F.aggregate(
        F.sort_array(spans), initial_value, merge_span, lambda acc: acc.covered
    )
