"""Incremental jobs over monthly deliveries of new and corrected vehicle reports.

A delivery is the set of ``unit`` rows received in one calendar month. Each step filters on that
timestamp range, or uses partition pruning if the table is partitioned by ``received_month`` (the
first day of the month).

Each job records a checksum of every processed delivery under its ``output`` folder, and later runs
process only the months whose checksum has not been recorded. Stored rows are append-only, so the
source may drop processed deliveries and still send late-arriving rows for those months.
"""

import hashlib
import operator
from collections.abc import Iterator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    isnull,
    lag,
    lit,
    struct,
    xxhash64,
)

from roadlens.functions import conditions as row
from roadlens.functions.numbers import casualties
from roadlens.functions.times import month_of
from roadlens.operators.frames import union_by_name
from roadlens.sources.batch_table import BatchTable
from roadlens.sources.files import (
    append_partitioned,
    read_parquet_or_empty,
    replace_partitions,
)
from roadlens.sources.filesystem import glob_paths, touch
from roadlens.sources.schemas import VEHICLE_KEY
from roadlens.sources.scratch import create_scratch_folder
from roadlens.sources.tables import Source, load_table

# The first day of a delivery's month, or None for rows with a null received_ts.
Month = date | None
_UNDATED = "undated"

# Sort order for deduplication: a vehicle's highest-ranking report is current. Nulls rank lowest.
PRECEDENCE = [
    "received_ts",
    "death_cnt",
    "tot_injry_cnt",
    "veh_dmag_scl_1_id",
    "veh_make_id",
]

_REPORT_SCHEMA = (
    "crash_id string, unit_nbr string, veh_make_id string, veh_dmag_scl_1_id string, "
    "tot_injry_cnt string, death_cnt string, received_ts timestamp_ntz"
)
_REPORT_COLUMNS = [field.split()[0] for field in _REPORT_SCHEMA.split(",")]
_VERSION_SCHEMA = f"{_REPORT_SCHEMA}, received_month date"
_TOTALS_SCHEMA = (
    "veh_make_id string, unit_count bigint, casualties bigint, received_month date"
)


def _list_markers(spark: SparkSession, folder: str) -> set[str]:
    """Return the marker file names in a folder, each of the form ``<month>_<checksum>``."""
    return {path.rpartition("/")[2] for path in glob_paths(spark, f"{folder}/*_*")}


def _received_in_months(months: list[Month]) -> Column:
    """Build a range predicate on ``received_ts``, as a derived month cannot be pushed down."""
    indices = {12 * month.year + month.month - 1 for month in months if month}
    edges = sorted(indices ^ {index + 1 for index in indices})
    bounds = [
        lit(f"{edge // 12:04}-{edge % 12 + 1:02}").cast("timestamp_ntz")
        for edge in edges
    ]
    ts = col("received_ts")
    ranges = [
        (ts >= start) & (ts < end) for start, end in zip(bounds[::2], bounds[1::2])
    ]
    return reduce(operator.or_, ranges + [ts.isNull()] * (None in months))


def _month_partition_filter(months: list[Month]) -> Column:
    month = col("received_month")
    return month.isin(list(filter(None, months))) | (
        month.isNull() & lit(None in months)
    )


class _DeliveryTracker:
    """Track which monthly deliveries of a table have been processed, using marker files.

    Each marker records an order-independent checksum of the month's rows. Adding or changing a row,
    as happens during the current month, makes that month unfinished again.
    """

    def __init__(self, units: DataFrame, folder: str):
        self._partitioned = "received_month" in units.columns
        if not self._partitioned:
            units = units.withColumn("received_month", month_of("received_ts"))
        self._spark = units.sparkSession
        self._units = units
        self._folder = folder
        # xxhash64 skips nulls, so hash an explicit null flag with each value.
        hash_inputs = [
            struct(isnull(column), column) for column in sorted(units.columns)
        ]
        checksum = F.sum(xxhash64(*hash_inputs).cast("decimal(28,0)"))
        checksums = units.groupBy("received_month").agg(checksum).collect()
        self._markers = {
            month: f"{month or _UNDATED}_{value}" for month, value in checksums
        }
        processed = _list_markers(self._spark, folder)
        unfinished = (
            month for month, marker in self._markers.items() if marker not in processed
        )
        self.unfinished = sorted(unfinished, key=lambda month: month or date.min)

    def finish(self, months: list[Month]) -> None:
        for month in months:
            touch(self._spark, f"{self._folder}/{self._markers[month]}")

    def rows(self, months: list[Month]) -> DataFrame:
        return self._units.filter(
            _month_partition_filter(months)
            if self._partitioned
            else _received_in_months(months)
        )


def _steps(months: list[Month], size: int) -> Iterator[list[Month]]:
    return (months[start : start + size] for start in range(0, len(months), size))


def _latest_reports(reports: DataFrame, *extra_keys: str) -> DataFrame:
    latest = reports.groupBy(*VEHICLE_KEY, *extra_keys).agg(
        F.max(struct(*PRECEDENCE)).alias("latest")
    )
    return latest.select(*VEHICLE_KEY, *extra_keys, "latest.*").select(
        *_REPORT_COLUMNS, *extra_keys
    )


def _report_tables(
    spark: SparkSession, output: str
) -> tuple[BatchTable, BatchTable, list[int]]:
    """Return the merge log, the compacted table, and the ids of uncompacted log batches.

    Compacted batch ``n`` is a snapshot of the current reports as of merge ``n``.
    """
    log = BatchTable(spark, f"{output}/reports", _REPORT_SCHEMA)
    compacted = BatchTable(spark, f"{output}/compacted", _REPORT_SCHEMA)
    last_compacted = max(compacted.batches(), default=-1)
    return log, compacted, [batch for batch in log.batches() if batch > last_compacted]


def merge_reports(reports: DataFrame, output: str) -> None:
    """Upsert vehicle reports into the merge-on-read table of current reports under ``output``.

    Reports are appended to a log without reading the table, and applied on read or compaction.
    Merges are idempotent and order-independent.
    """
    log, _, _ = _report_tables(reports.sparkSession, output)
    log.append(_latest_reports(reports.dropna(subset=VEHICLE_KEY)))


def read_current_units(spark: SparkSession, output: str) -> DataFrame:
    """Return the current report for each vehicle in the table under ``output``."""
    log, compacted, uncompacted = _report_tables(spark, output)
    snapshot = compacted.read_last()
    updates = log.read(uncompacted)
    if not uncompacted:
        return snapshot
    candidates = union_by_name(
        updates, snapshot.join(updates, VEHICLE_KEY, "left_semi")
    )
    return union_by_name(
        snapshot.join(updates, VEHICLE_KEY, "left_anti"), _latest_reports(candidates)
    )


def compact_current_units(
    spark: SparkSession, output: str, min_growth: float = 0.25
) -> None:
    """Write a new snapshot once the uncompacted log reaches ``min_growth`` of the last one's size.

    The threshold keeps the total compaction cost proportional to the volume of data delivered.
    """
    log, compacted, uncompacted = _report_tables(spark, output)
    if uncompacted and log.size(uncompacted) >= min_growth * compacted.size(
        compacted.batches()[-1:]
    ):
        compacted.write(read_current_units(spark, output), uncompacted[-1])


def _quarantine_keyless_rows(deliveries: _DeliveryTracker, path: str) -> None:
    """Append null-key rows that are not yet quarantined, keeping duplicates within a delivery."""
    keyless = deliveries.rows(deliveries.unfinished).filter(
        "crash_id IS NULL OR unit_nbr IS NULL"
    )
    quarantined = read_parquet_or_empty(
        keyless.sparkSession, path, keyless.schema.toDDL()
    )
    existing = quarantined.filter(
        _month_partition_filter(deliveries.unfinished)
    ).select(keyless.columns)
    append_partitioned(keyless.exceptAll(existing), path, "received_month")


def current_units_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    months_per_step: int = 12,
) -> DataFrame:
    """Upsert unprocessed deliveries and return the latest report for each vehicle.

    Rows with a null crash id or vehicle number are quarantined in the ``set_aside`` table. An
    interrupted run loses at most one step of ``months_per_step`` deliveries.
    """
    output = output or create_scratch_folder(spark, "current-units")
    deliveries = _DeliveryTracker(load_table(spark, source, "unit"), f"{output}/merged")
    if deliveries.unfinished:
        _quarantine_keyless_rows(deliveries, f"{output}/set_aside")
    for months in _steps(deliveries.unfinished, months_per_step):
        merge_reports(deliveries.rows(months), output)
        deliveries.finish(months)
    compact_current_units(spark, output)
    return read_current_units(spark, output)


def _compute_deltas(versions: DataFrame, months: list[date]) -> DataFrame:
    """Return deltas that add each new version in ``months`` and retract the one it replaces."""
    month = col("received_month")
    new_versions = versions.filter(month.isin(months))
    prior_versions = versions.filter(month < months[0]).join(
        new_versions, VEHICLE_KEY, "left_semi"
    )
    # A vehicle has at most one version per month, which bounds the window partition size.
    vehicle_window = Window.partitionBy(VEHICLE_KEY).orderBy(month)

    def build_delta(sign: int) -> Column:
        return struct(
            "veh_make_id",
            lit(sign).cast("bigint").alias("unit_count"),
            (sign * col("casualties")).alias("casualties"),
        )

    return (
        _latest_reports(union_by_name(new_versions, prior_versions), "received_month")
        .withColumn("casualties", coalesce(casualties(), lit(0)))
        .withColumn("taken_back", lag(build_delta(-1)).over(vehicle_window))
        .filter(month >= months[0])
        .select(month, inline(array(build_delta(1), "taken_back")))
        .dropna(subset="unit_count")
    )


def _running_totals(deltas: DataFrame, months: list[date]) -> DataFrame:
    """Return the cumulative sum of the deltas per make as of each of ``months``."""
    group_keys = ["received_month", "veh_make_id"]
    sums = [F.sum(metric).alias(metric) for metric in ("unit_count", "casualties")]
    months_affected = F.filter(
        lit(months), lambda month: month >= col("received_month")
    )
    return (
        deltas.groupBy(group_keys)
        .agg(*sums)
        .withColumn("received_month", explode(months_affected))
        .groupBy(group_keys)
        .agg(*sums)
    )


def _cumulative_month_markers(delivery_markers: set[str]) -> dict[date, str]:
    """Map each month, in order, to a marker that changes when it or an earlier month gains rows."""
    month_markers, running_hash = {}, hashlib.sha256()
    for marker in sorted(delivery_markers):
        running_hash.update(marker.encode())
        month = date.fromisoformat(marker.partition("_")[0])
        month_markers[month] = f"{month}_{running_hash.hexdigest()}"
    return month_markers


def incremental_make_casualties(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    months_per_step: int = 12,
) -> DataFrame:
    """Incrementally update the month-end vehicle and casualty totals per make.

    The job stores each vehicle's latest version per month. A month's totals are the previous
    month's totals plus its new versions, minus the versions they replace, so earlier months are
    neither recomputed nor changed. Late-arriving rows are appended to their month's versions, and
    totals are recomputed from that month onward. Returns the totals of all months for known makes.
    """
    output = output or create_scratch_folder(spark, "make-casualties")
    versions_path = f"{output}/versions"
    totals_path = f"{output}/totals"
    units = load_table(spark, source, "unit").dropna(
        subset=[*VEHICLE_KEY, "received_ts"]
    )
    columns = [
        column
        for column in units.columns
        if column in (*_REPORT_COLUMNS, "received_month")
    ]
    deliveries = _DeliveryTracker(units.select(columns), f"{output}/stored")
    for months in _steps(deliveries.unfinished, months_per_step):
        versions = _latest_reports(deliveries.rows(months), "received_month")
        append_partitioned(versions, versions_path, "received_month")
        deliveries.finish(months)

    month_markers = _cumulative_month_markers(_list_markers(spark, f"{output}/stored"))
    applied = _list_markers(spark, f"{output}/applied")
    stale_months = [
        month for month, marker in month_markers.items() if marker not in applied
    ]
    for months in _steps(stale_months, months_per_step):
        previous_month = max(
            (month for month in month_markers if month < months[0]), default=None
        )
        previous_totals = read_parquet_or_empty(
            spark, totals_path, _TOTALS_SCHEMA
        ).filter(col("received_month") == lit(previous_month))
        deltas = _compute_deltas(
            read_parquet_or_empty(spark, versions_path, _VERSION_SCHEMA), months
        )
        totals = _running_totals(union_by_name(previous_totals, deltas), months)
        replace_partitions(totals, totals_path, "received_month")
        for month in months:
            touch(spark, f"{output}/applied/{month_markers[month]}")
    return (
        read_parquet_or_empty(spark, totals_path, _TOTALS_SCHEMA)
        .filter(row.has_make() & (col("unit_count") > 0))
        .select("received_month", "veh_make_id", "unit_count", "casualties")
    )
