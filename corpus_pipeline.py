"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. Its
output is materialized as Parquet, so losing an executor requires recomputing at most the current
stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from roadlens.llm.language import keep_identified, learn_dictionaries
from roadlens.llm.mixing import mixed_documents
from roadlens.llm.queries import held_out, pack_documents, plan_mixture
from roadlens.llm.secrets import redact_secrets
from roadlens.llm.simhash import drop_near_duplicates
from roadlens.sources.scratch import materialize
from roadlens.sources.tables import load_table

# Output columns of every stage except the last. These stages ignore extra input columns and
# return an empty result for empty input.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no identifiable language, including null text and text without letters.

    Language dictionaries are trained on the input's ``lang`` labels; rows with a null label are
    classified like any other. If all labels are null, no document can be identified. Duplicate
    rows are preserved.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return keep_identified(docs, learn_dictionaries(docs.filter(~held_out())))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each group of near duplicates.

    Exact duplicates belong to the same group. All null and empty texts form a single group.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` (null for null text). No rows are dropped."""
    redacted = redact_secrets(docs.select(DOCUMENT_COLUMNS))
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the target source mixture.

    Each row appears at most twice and keeps its ID. Null is treated as a separate source.
    Documents with no words do not contribute to the mixture and are dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return mixed_documents(docs, plan_mixture(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every document, including duplicates, into training sequences.

    Null or empty text counts as a single end-of-document token.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
