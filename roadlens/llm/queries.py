"""Queries that run the operators with production settings on a directory of ``<table>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_or,
    col,
    concat_ws,
    crc32,
    explode,
    instr,
    lit,
    lower,
    lpad,
    replace,
    sha2,
    size,
    substr,
    transform,
    xxhash64,
)

from roadlens.llm import (
    language,
    mixing,
    quality,
    search,
    secrets,
    simhash,
    toxicity,
    urls,
)
from roadlens.llm.main_text import extract_main_text
from roadlens.llm.packing import pack_pieces
from roadlens.llm.tokens import token_pieces
from roadlens.operators.joins import lookup, lookup_with_auto_broadcast
from roadlens.sources.scratch import materialize
from roadlens.sources.tables import Source, load_table, load_tables

TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4_096
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = (
    urls.Rule("allow", "com"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set for language identification."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token IDs with their checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    pieces = token_pieces(
        docs, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def plan_mixture(docs: DataFrame) -> mixing.Mixture:
    """Plan a mixture of 150% of the total word count, with at most two epochs per source."""
    weights = mixing.cycling_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, budget_ratio=1.5, max_epochs=2)


def toxicity_severity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's expected severity, from 0 (clean) to 3, and whether it is toxic.

    The labels are binary, so grades 2 and 3 correspond to 3 and 6 distinct abusive terms.
    """
    docs = load_table(spark, source, "documents")
    labels = load_table(spark, source, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    model = toxicity.fit_severity(
        toxicity.sample_labelled_examples(docs, labels), escalate_at=(3, 6)
    )
    return toxicity.score_severity(docs, model)


def sequence_packing(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each document piece a position in a sequence of at most 4,096 tokens."""
    return pack_documents(load_table(spark, source, "documents"))


def language_identification(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language, training on the documents that are not ``held_out``."""
    docs = load_table(spark, source, "documents")
    predictions = language.identify_languages(
        docs, language.learn_dictionaries(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def nearest_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Find the top 10 other embeddings by quantized inner product for every 100th embedding."""
    vector = search.quantize("embedding", 1_024).alias("vector")
    vectors = load_table(spark, source, "embeddings").select("vec_id", vector)
    return search.top_k_inner_products(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10
    )


def _page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return pages that match a labelled document, flagged ``bad`` if it is toxic or low quality.

    A page matches if its main text, with or without the headline, equals the document's text,
    ignoring spaces and newlines.
    """

    def hash_content(text: Column | str) -> Column:
        return xxhash64(replace(replace(text, lit("\n")), lit(" ")))

    is_bad = bool_or((col("toxic") == 1) | (col("quality") == 0)).alias("bad")
    doc_labels = materialize(labels.groupBy("doc_id").agg(is_bad))
    non_blank_docs = docs.select("doc_id", "text").filter(col("text").rlike(r"\S"))
    labelled_docs = lookup_with_auto_broadcast(
        non_blank_docs, doc_labels, ["doc_id"], "inner"
    )
    content_labels = labelled_docs.groupBy(hash_content("text").alias("content")).agg(
        bool_or("bad").alias("bad")
    )
    body_text = substr("text", instr("text", "\n") + 1)
    content_hash = explode(
        array_distinct(array(hash_content("text"), hash_content(body_text)))
    )
    page_hashes = materialize(
        extract_main_text(pages).select("url", content_hash.alias("content"))
    )
    return lookup(page_hashes, content_labels, ["content"], "inner")


def url_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each page as allowed or blocked by URL rules, falling back to host reputation."""
    pages, docs, labels = load_tables(spark, source, "pages", "documents", "labels")
    reputation = urls.fit_reputation(_page_outcomes(pages, docs, labels))
    return urls.classify_urls(pages, reputation, URL_RULES)


def source_mixture(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's sampled word count along with its source's size and target."""
    sampled_counts = mixing.count_sampled_words(
        plan_mixture(load_table(spark, source, "documents"))
    )
    return sampled_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's quality metrics and flags, using those labelled good as the trusted set."""
    docs = load_table(spark, source, "documents").select("doc_id", "text")
    trusted_ids = (
        load_table(spark, source, "labels").filter(col("quality") == 1).select("doc_id")
    )
    trusted_docs = lookup_with_auto_broadcast(
        docs, trusted_ids, ["doc_id"], "left_semi"
    )
    return quality.score_quality(docs, quality.fit_log_ratios(trusted_docs, docs))


def secret_findings(spark: SparkSession, source: Source) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash for the base kinds."""
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return secrets.scan_secrets(load_table(spark, source, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(load_table(spark, source, "pages"))


def near_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(load_table(spark, source, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
