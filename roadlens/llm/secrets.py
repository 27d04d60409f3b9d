"""Incremental secret scanning across all file versions, deduplicated by content hash.

Each text is identified by its SHA-256 hash, the *blob*. A scan cache records which rule versions
have been applied to each blob, along with their findings. A run scans only the uncached pairs, so
copies, renames and reverts need no rescan, and editing a rule reruns only that rule. The
implementation uses only built-in Spark SQL functions.
"""

import hashlib
import json
import operator
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from roadlens.operators.frames import union_by_name
from roadlens.operators.joins import find_hot_keys, lookup_with_auto_broadcast
from roadlens.sources.batch_table import BatchTable
from roadlens.sources.scratch import materialize, create_scratch_folder

_SCAN_CACHE_SCHEMA = (
    "blob binary, rule_versions array<bigint>,"
    " findings array<struct<rule_version: bigint, start: bigint, end: bigint>>"
)
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects secrets as the leftmost non-overlapping matches of a Java regex.

    Matches must be non-empty, and are dropped if their ``group`` is shorter than ``min_length``. If
    ``hints`` are given, every match must contain one, and texts without any are skipped.
    """

    kind: str
    pattern: str
    hints: tuple[str, ...] = ()
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> int:
        """A hash of the rule's fields, which changes whenever the rule does."""
        return int(
            hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:15], 16
        )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        hints=("=", ":"),
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", hints=("AKIA",)),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]*KEY-----)?",
        hints=("-----BEGIN ",),
    ),
    SecretRule(
        "web_token",
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}",
        hints=(".eyJ",),
    ),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}=*", hints=("Bearer ",)),
    SecretRule("url_login", r"(?<=://)[^\s/:@]++:[^\s/@]++@", hints=("@",)),
    SecretRule(
        "service_token",
        r"\b(?:gh[opsur]|[rs]k_live|npm)_[A-Za-z0-9]{24,}",
        hints=("_",),
    ),
)


def _content_hash() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("blob")


def _matches(rule: SecretRule) -> Column:
    """Return each match's length, relative end offset and validity if the rule is pending."""
    text, pattern = col("text"), lit(rule.pattern)
    parts = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
    )
    matches = transform(
        F.filter(parts, lambda part: part["match"].isNotNull()),
        lambda part, index: struct(
            lit(rule.version).cast("bigint").alias("rule_version"),
            index.alias("turn"),
            length(part["match"]).alias("length"),
            (length(part["gap"]) + length(part["match"])).alias("advance"),
            (length(part["value"]) >= rule.min_length).alias("counts"),
        ),
    )
    is_pending = array_contains("rule_versions", rule.version)
    passes_prefilter = reduce(
        operator.or_, map(text.contains, rule.hints), lit(not rule.hints)
    )
    return when(
        is_pending & passes_prefilter & text.rlike(rule.pattern), matches
    ).otherwise(array())


def _scan(unseen: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob's ``text`` into cache rows. Offsets use running sums to keep time linear."""
    matches = (
        unseen.select(
            "blob", "rule_versions", concat(*map(_matches, rules)).alias("matches")
        )
        .dropDuplicates(["blob"])
        .select("blob", "rule_versions", inline_outer("matches"))
    )
    end = F.sum("advance").over(
        Window.partitionBy("blob", "rule_version").orderBy("turn")
    )
    finding = struct("rule_version", (col("end") - col("length")).alias("start"), "end")
    return (
        matches.withColumn("end", end)
        .groupBy("blob", "rule_versions")
        .agg(collect_list(when(col("counts"), finding)).alias("findings"))
    )


def _with_texts(pending: DataFrame, texts: DataFrame, paths: DataFrame) -> DataFrame:
    """Join each pending blob to its ``text`` via ``holder``, the hash of one of its paths.

    A (blob, path) pair that occurs very often in ``paths`` would skew the join, so those rows are
    deduplicated map-side before they are shuffled or scanned.
    """
    if hot_keys := find_hot_keys(paths, ["blob", "path"]).pieces:
        is_hot_key = xxhash64("blob", "path").isin(list(hot_keys))
        texts = union_by_name(
            texts.filter(~is_hot_key), texts.filter(is_hot_key).distinct()
        )
    keyed_texts = texts.select("blob", xxhash64("path").alias("holder"), "text")
    return keyed_texts.join(pending, ["blob", "holder"])


def _update_scan_cache(
    cache: BatchTable,
    versions: DataFrame,
    path: Sequence[str],
    rules: Sequence[SecretRule],
) -> DataFrame:
    """Scan cache misses, append them as a new batch, and return each row's ``path`` and ``blob``."""
    if not rules:
        raise ValueError("At least one rule is needed")
    texts = versions.select(struct(*path).alias("path"), _content_hash(), "text")
    paths = materialize(texts.drop("text"))
    scanned_versions = flatten(collect_set("rule_versions")).alias("seen")
    scanned = cache.read().groupBy("blob").agg(scanned_versions)
    current_versions = lit([rule.version for rule in rules]).cast("array<bigint>")
    pending_versions = array_except(current_versions, coalesce("seen", array())).alias(
        "rule_versions"
    )
    # Pick one representative path per blob so that heavily duplicated blobs do not skew the join.
    blobs = paths.groupBy("blob").agg(F.min(xxhash64("path")).alias("holder"))
    pending = blobs.join(scanned, "blob", "left").select(
        "blob", "holder", pending_versions
    )
    pending = materialize(pending.filter(size("rule_versions") > 0))
    if not pending.isEmpty():
        cache.append(_scan(_with_texts(pending, texts, paths), rules))
    return paths


def _with_spans(
    df: DataFrame, cache: BatchTable, rules: Sequence[SecretRule]
) -> DataFrame:
    """Add ``spans``, the cached findings of the current rule versions for each row's ``blob``."""
    rule_position = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    )
    kind = element_at(lit([rule.kind for rule in rules]), col("listed").cast("int"))
    sorted_spans = sort_array(
        collect_set(struct("start", "listed", "end", kind.alias("kind")))
    )
    spans = transform(
        sorted_spans, lambda span: struct(span["kind"], span["start"], span["end"])
    )
    findings = (
        cache.read()
        .select("blob", inline("findings"))
        .withColumn("listed", rule_position)
    )
    blob_spans = (
        findings.filter("listed > 0")
        .groupBy("blob")
        .agg(spans.cast(_SPANS_SCHEMA).alias("spans"))
    )
    joined = lookup_with_auto_broadcast(df, materialize(blob_spans), ["blob"])
    return joined.withColumn("spans", coalesce("spans", array().cast(_SPANS_SCHEMA)))


def _open_scan_cache(df: DataFrame, folder: str | None) -> BatchTable:
    spark = df.sparkSession
    return BatchTable(
        spark, folder or create_scratch_folder(spark, "ledger"), _SCAN_CACHE_SCHEMA
    )


def scan_secrets(
    versions: DataFrame,
    cache_folder: str | None = None,
    rules: Sequence[SecretRule] = RULES,
    path: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``path`` columns (e.g. commit, file name) and secret ``spans`` in ``text``.

    A span has ``kind``, ``start`` and an exclusive ``end`` in code points. Spans are sorted by
    start, then by rule order. The scan cache persists in ``cache_folder`` if given, and otherwise
    lasts only for this application. Cache writes are atomic; only one run may write at a time.

    Texts are scanned in full. A null text is treated as empty and has no spans. Duplicate rows and
    rows with null path columns are all returned with their spans.
    """
    cache = _open_scan_cache(versions, cache_folder)
    paths = _update_scan_cache(cache, versions, path, rules)
    return _with_spans(paths, cache, rules).select("path.*", "spans")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used inside a loop."""
    return transform(array(value), func)[0]


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each group of overlapping spans in the text with a single mask."""
    gaps = arrays_zip(
        array_prepend(sort_array(spans["end"]), lit(0).cast("bigint")).alias("start"),
        array_append(spans["start"], length(text).cast("bigint")).alias("end"),
    )
    gaps = F.filter(gaps, lambda gap: gap["start"] <= gap["end"])

    # UTF-32 uses four bytes per code point, so slicing needs no scan from the start of the text.
    def extract_gap(utf32: Column, gap: Column) -> Column:
        gap_bytes = substring(
            utf32, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
        )
        return decode(concat(lit("\ufeff".encode("utf-32-be")), gap_bytes), "UTF-32")

    encoded = encode(text, "UTF-32")
    segments = _evaluate_once(
        encoded, lambda utf32: transform(gaps, lambda gap: extract_gap(utf32, gap))
    )
    return array_join(segments, mask)


def redact_secrets(
    docs: DataFrame,
    cache_folder: str | None = None,
    rules: Sequence[SecretRule] = RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace the secrets that :func:`scan_secrets` finds in ``text`` with ``mask``, keeping all rows.

    Overlapping spans share one mask. Other columns and texts without secrets are unchanged.
    """
    cache = _open_scan_cache(docs, cache_folder)
    _update_scan_cache(cache, docs, ["doc_id"], rules)
    scanned = _with_spans(
        docs.select(_content_hash(), struct("*").alias("row")), cache, rules
    )
    text, spans = col("row.text"), col("spans")
    redacted = when(size(spans) > 0, _mask_spans(text, spans, mask)).otherwise(text)
    columns = [
        (redacted if name == "text" else col("row")[name]).alias(name)
        for name in docs.columns
    ]
    return scanned.select(columns)
