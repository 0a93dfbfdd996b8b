"""Jobs that run each operator with its production settings on a folder of Parquet tables.

The folder contains ``documents`` and, for jobs that need them, ``labels``, ``benchmark`` and ``pages``. Large outputs,
such as spans and texts, are returned as SHA-256 digests so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.decontamination import measure_contamination
from orderloom.llm.jaccard import group_near_duplicates
from orderloom.llm.language import identify_languages, train_language_model
from orderloom.llm.mixing import MixConfig, mix_sources
from orderloom.llm.pii import detect_pii
from orderloom.llm.postings import build_index
from orderloom.llm.quality import train_quality_model, quality_features
from orderloom.llm.repetition import evaluate_repetition
from orderloom.llm.substrings import remove_duplicate_substrings
from orderloom.llm.toxicity import train_toxicity_model, score_toxicity
from orderloom.llm.urls import ALLOW, BLOCK, filter_urls
from orderloom.operators.joins import lookup_join
from orderloom.sources.frames import create_literal_df
from orderloom.sources.scratch import materialize

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
# The token budget is the corpus size: half from the open web, half of each domain in English, sources weighted equally.
TRAINING_MIX = MixConfig(
    weights={"domain": {"web": 0.5, "books": 0.3, "news": 0.2}, "lang": {"en": 3.0}},
    domains={
        **dict.fromkeys(("src1", "src2", "src3", "src4"), "books"),
        **dict.fromkeys(("src5", "src6", "src7", "src8", "src9"), "news"),
    },
)


def read_corpus_table(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    return evaluate_repetition(read_corpus_table(spark, folder))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest of the base spans, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span.base)
    return detect_pii(read_corpus_table(spark, folder)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's languages with a model trained on 80% of the documents; the rest are ``held_out``."""
    docs = read_corpus_table(spark, folder)
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    mixture = F.to_json("languages").alias("mixture")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", mixture
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and the positive class ``prior``; a third of the documents are ``held_out``.

    Training documents labelled good are the positives, and all of them form the unlabelled set. Label 0 is never used.
    """
    docs = read_corpus_table(spark, folder)
    held_out = _in_fold(1, of=3)
    features = materialize(
        docs.select("doc_id", quality_features("text").alias("features"))
    )
    positive_ids = (
        read_corpus_table(spark, folder, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    unlabelled = features.filter(~held_out)
    model = train_quality_model(
        lookup_join(unlabelled, positive_ids, ["doc_id"], "left_semi"), unlabelled
    )
    scores = features.select("doc_id", model.score("features").alias("score"))
    return _select_predictions(scores, held_out).withColumn("prior", F.lit(model.prior))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels; the rest are ``held_out``."""
    docs = read_corpus_table(spark, folder).select("doc_id", "text")
    held_out = _in_fold(0, of=5)
    labels = (
        read_corpus_table(spark, folder, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    model = train_toxicity_model(
        lookup_join(docs, labels.distinct(), ["doc_id"], "inner")
    )
    return _select_predictions(score_toxicity(docs, model), held_out)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.75."""
    return group_near_duplicates(read_corpus_table(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by :data:`URL_RULES`, directly or through an alias."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return filter_urls(read_corpus_table(spark, folder, "pages"), rules)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words match benchmark 10-grams, with a digest of the matched items."""
    index = build_index(read_corpus_table(spark, folder))
    items_csv = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return measure_contamination(
        index, read_corpus_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items_csv, 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words 35-word substring deduplication removes per document, with a digest of the remaining text."""
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\t-\r]\s*| \s+", " "
    )
    text_digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return remove_duplicate_substrings(read_corpus_table(spark, folder)).select(
        "doc_id", "n_words", "n_removed", text_digest
    )


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample documents according to :data:`TRAINING_MIX`, with one row for each epoch a document appears in."""
    mixed = mix_sources(read_corpus_table(spark, folder), TRAINING_MIX)
    return mixed.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )
