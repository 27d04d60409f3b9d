"""Classify free-text charges into offences, allowing for typos, abbreviations and paraphrases.

Each text is split into clauses, and officer remarks are filtered out. The remaining phrases are
clustered with their misspellings, without a dictionary. Groups are labelled by keyword pattern
first, then by word overlap with the labelled groups. Any group still unlabelled becomes its own
offence. A speed above a stated limit is classified as speeding regardless of wording.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    explode,
    expr,
    flatten,
    inline,
    lit,
    log1p,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    translate,
    trim,
    upper,
    when,
    xxhash64,
    zip_with,
)

from roadlens.functions import conditions as row
from roadlens.models.offence_cues import (
    OFFENCE_PATTERNS,
    SPEEDING,
    OffencePatterns,
    match_offence,
    excluded_offences,
)
from roadlens.operators.joins import lookup, lookup_with_auto_broadcast
from roadlens.operators.typos import group_misspellings
from roadlens.sources.scratch import ScratchTable, materialize
from roadlens.sources.tables import Source, load_table

_CHARGE_SEPARATOR = r"[;\r\n]"
_REMARK_SEPARATOR = r"\s[-–]\s"
# Words that indicate a narrative remark rather than a charge.
_NARRATIVE = r"\b(I|HE|SHE|THEY|WAS|WERE|SAID|SAYS|STATED|TOLD|SAW|CLAIM\w+|DENIE[SD]|WITNESS\w*)\b"
# A speed and its limit, as in '70 MPH IN A 45 ZONE' or '70/45 MPH'.
_SPEED_AND_LIMIT = (
    r"\b(\d{1,3})\s*(?:[MK]PH\s*)?(?:IN\s+(?:AN?\s+)?|/\s*(?=\d+\s*(?:[MK]PH|ZONE)))"
    r"(\d{1,2}[05])(?:\s*[MK]PH)?(?:\s*ZONE)?\b"
)
_NUMERIC_DETAILS = rf"\b(?:RULE|SECTION|COUNT)\s*\d+|{_SPEED_AND_LIMIT}"
_WORD_SUFFIX = r"(?<=\w{3})(ING|IVE|ED|ES|LY|S|E)\b"
_ACCENTED = "ÁÀÂÄÇÉÈÊËÍÎÏÑÓÔÖÚÙÛÜ"
_UNACCENTED = "AAAACEEEEIIINOOOUUUU"
# Minimum frequency, relative to the most common spelling, for a spelling to label its group.
_INFORMATIVE_SHARE = 0.1
# Minimum share of an unlabelled group's total stem weight needed to assign it to an offence.
_SIMILARITY_THRESHOLD = 0.55


def _normalize_clause(clause: Column) -> Column:
    """Convert a clause to unaccented upper-case words, removing rule numbers, counts and speeds."""
    words = regexp_replace(
        translate(upper(clause), _ACCENTED, _UNACCENTED), _NUMERIC_DETAILS, " "
    )
    return trim(regexp_replace(words, r"\P{L}+", " "))


def _remove_spaces(phrase_col: str) -> Column:
    """Remove spaces so that missing or misplaced spaces do not affect matching."""
    return replace(phrase_col, lit(" "))


def _exceeds_speed_limit(clause_col: str) -> Column:
    captures = (
        regexp_extract_all(upper(clause_col), lit(_SPEED_AND_LIMIT), n) for n in (1, 2)
    )
    speeds, limits = (capture.cast("array<int>") for capture in captures)
    return array_contains(
        zip_with(speeds, limits, lambda speed, limit: speed > limit), True
    )


def _extract_charge_clauses(texts: DataFrame) -> DataFrame:
    """Extract the clauses that state a charge, each with its normalized ``phrase`` and phrase ``id``.

    Semicolons and line breaks separate charges, unless what follows is narrative. Among
    dash-separated clauses, keep the most frequent standalone charge, falling back to the first.
    Also keep any that appear as a standalone charge elsewhere or state a speed above a limit.
    """
    clauses = materialize(
        texts.select(
            xxhash64("charge").alias("text_id"),
            "row_count",
            col("charge")
            .rlike(f"{_CHARGE_SEPARATOR}|{_REMARK_SEPARATOR}")
            .alias("has_more"),
            posexplode(split("charge", _CHARGE_SEPARATOR)).alias("part", "clauses"),
        )
        .select(
            "*",
            posexplode(split("clauses", _REMARK_SEPARATOR)).alias("position", "phrase"),
        )
        .withColumn("over_limit", _exceeds_speed_limit("phrase"))
        .withColumn("phrase", _normalize_clause(col("phrase")))
        .withColumn("id", xxhash64(_remove_spaces("phrase")))
        .drop("clauses")
    )
    standalone_charges = clauses.filter(~col("has_more"))
    standalone_counts = standalone_charges.groupBy("id").agg(
        F.sum("row_count").alias("alone")
    )
    has_content = (col("phrase") != "") | col("over_limit")
    is_candidate = has_content & ~col("phrase").rlike(_NARRATIVE)
    sort_order = [
        ~has_content,
        ~is_candidate,
        desc_nulls_last("alone"),
        "part",
        "position",
    ]

    def is_top_ranked(*partition_cols: str) -> Column:
        return (
            row_number().over(Window.partitionBy(*partition_cols).orderBy(sort_order))
            == 1
        )

    is_independent = (
        is_top_ranked("text_id", "part") | col("alone").isNotNull() | col("over_limit")
    )
    is_charge = is_top_ranked("text_id") | (is_candidate & is_independent)
    return (
        lookup(clauses, standalone_counts, ["id"])
        .withColumn("charging", is_charge)
        .filter("charging")
    )


def _classify_by_patterns(phrases: DataFrame, cues: OffencePatterns) -> DataFrame:
    """Return each spelling group's most frequent phrase and pattern-matched offence (``cue``)."""
    top_phrase = F.max(struct("rows", "phrase"))
    top_match = F.max(when(col("cue").isNotNull(), struct("rows", "cue")))
    is_informative = top_match["rows"] >= _INFORMATIVE_SHARE * top_phrase["rows"]
    return (
        phrases.withColumn("cue", match_offence("phrase", cues))
        .groupBy("group")
        .agg(
            top_phrase["phrase"].alias("usual_wording"),
            when(is_informative, top_match["cue"]).alias("cue"),
        )
    )


def _classify_by_similarity(groups: ScratchTable, cues: OffencePatterns) -> DataFrame:
    """Assign each group an ``offence`` by pattern, then word overlap, then its own wording.

    Each stem is weighted by its inverse frequency across groups. That weight is split between the
    offences of the labelled groups containing the stem, which avoids pairwise group comparisons.
    """
    stems = array_distinct(
        split(regexp_replace("usual_wording", _WORD_SUFFIX, ""), " ")
    )
    group_stems = groups.rows.withColumn(
        "barred", excluded_offences("usual_wording", cues)
    )
    group_stems = materialize(
        group_stems.select("group", "cue", "barred", explode(stems).alias("stem"))
    )
    is_labelled = col("cue").isNotNull()
    stem_stats = (
        group_stems.groupBy("stem", "cue")
        .count()
        .groupBy("stem")
        .agg(
            log1p(groups.row_count / F.sum("count")).alias("weight"),
            F.sum(when(is_labelled, col("count"))).alias("cued_uses"),
            collect_list(when(is_labelled, struct("cue", "count"))).alias("votes"),
        )
    )
    share = F.sum(expr("weight / all_weight * count / cued_uses")).alias("share")
    similarity_matches = (
        lookup(group_stems.filter(~is_labelled).drop("cue"), stem_stats, ["stem"])
        .withColumn("all_weight", F.sum("weight").over(Window.partitionBy("group")))
        .select("*", inline("votes"))
        .filter(~array_contains("barred", col("cue")))
        .groupBy("group", col("cue").alias("similar"))
        .agg(share)
        .filter(col("share") >= _SIMILARITY_THRESHOLD)
    )
    offence = coalesce("cue", "similar", "usual_wording").alias("offence")
    classified = groups.rows.join(similarity_matches, "group", "left")
    return classified.select("group", "usual_wording", "cue", offence)


def charge_wording_groups(
    spark: SparkSession, source: Source, cues: OffencePatterns = OFFENCE_PATTERNS
) -> DataFrame:
    """Return each distinct charge text with its row count, canonical wording and offences.

    ``usual_wording`` and ``offence`` describe the first charge, and ``all_offences`` is a
    semicolon-separated list. ``speeding`` is true if any offence is speeding, and
    ``found_by_keyword`` is true if the text matches the report's SPEED keyword filter. The report
    miscounts the texts where these two flags differ.
    """
    charges = load_table(spark, source, "charges").dropna(subset="charge")
    texts = materialize(charges.groupBy("charge").agg(count("*").alias("row_count")))
    clauses = materialize(_extract_charge_clauses(texts))
    phrases = clauses.groupBy("id", "phrase").agg(F.sum("row_count").alias("rows"))
    spellings = clauses.groupBy("id", _remove_spaces("phrase").alias("text")).agg(
        F.sum("row_count").alias("weight")
    )
    groups = materialize(group_misspellings(spellings).select("id", "group"))
    group_labels = _classify_by_similarity(
        ScratchTable(_classify_by_patterns(phrases.join(groups, "id"), cues)), cues
    )
    over_limit_offences = array_compact(array("cue", lit(SPEEDING)))
    clause_offences = (
        when(col("over_limit"), over_limit_offences)
        .otherwise(array("offence"))
        .alias("meant")
    )
    sorted_clauses = sort_array(
        collect_list(struct("part", "position", "usual_wording", clause_offences))
    )
    labelled_clauses = lookup(clauses, groups.join(group_labels, "group"), ["id"])
    clauses_by_text = labelled_clauses.groupBy("text_id").agg(
        sorted_clauses.alias("clauses")
    )
    offences = array_distinct(flatten("clauses.meant"))
    return texts.join(clauses_by_text, xxhash64("charge") == col("text_id")).select(
        "charge",
        "row_count",
        col("clauses.usual_wording")[0].alias("usual_wording"),
        offences[0].alias("offence"),
        array_contains(offences, SPEEDING).alias("speeding"),
        row.mentions_speed().alias("found_by_keyword"),
        array_join(offences, "; ").alias("all_offences"),
    )


def charges_with_offence(
    spark: SparkSession, source: Source, cues: OffencePatterns = OFFENCE_PATTERNS
) -> DataFrame:
    """Enrich each charge row with its offences so that charges can be aggregated by offence."""
    offence_cols = ["offence", "all_offences", "speeding"]
    offences = materialize(
        charge_wording_groups(spark, source, cues).select("charge", *offence_cols)
    )
    charges = load_table(spark, source, "charges")
    return lookup_with_auto_broadcast(charges, offences, ["charge"]).select(
        *charges.columns, *offence_cols
    )
