"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the session, the previous stage's output and the input table directory. All but the last
preserve the input columns. Every row is treated as a separate document, even if its id is null or duplicated,
and all stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.jaccard import drop_near_duplicates
from orderloom.llm.jobs import TRAINING_MIX, read_corpus_table
from orderloom.llm.mixing import mix_sources
from orderloom.llm.pii import mask_pii
from orderloom.llm.repetition import drop_repetitive
from orderloom.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive, symbol-heavy or too short, including those with null or empty text."""
    return drop_repetitive(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Documents with no words are retained."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Documents with no words are retained."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return mask_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample and downsample documents to the training mix weights. Documents with no words are dropped."""
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
