"""Load landing CSV files into staging, atomically per file or traffic file pair.

A load first snapshots the pending files and their validation results into its own landing
directory. Every table is populated from that snapshot, so files that arrive or change during the
load cannot make the tables inconsistent. The snapshot is removed after the commit.

The pollers' source files are never modified. A ledger tracks loaded files so that later runs do
not open them, and stores the contents of each rejected file with the reason. Rejected files are
retried on the next run, so an unpaired traffic file is loaded once its counterpart arrives.
A retry adds a ledger entry only if the result has changed.
"""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from citymetrics.functions.labels import pair_name, traffic_file_kind
from citymetrics.functions.times import now, utc_date
from citymetrics.operators.ranking import first_per_group
from citymetrics.operators.spreading import (
    semi_join,
    attach,
    lookup_join,
    repartition_if_small,
    task_count,
)
from citymetrics.schemas import (
    EXTRACTED_AT,
    PARTITION_DAY,
    TRAFFIC,
    VERTICES,
    WEATHER,
    RecordLayout,
)
from citymetrics.sources.landing import parse_files, read_landing
from citymetrics.sources.scratch import working_copy
from citymetrics.sources.staging import (
    STAGED_TRAFFIC,
    STAGED_VERTICES,
    STAGED_WEATHER,
    StagedTable,
    Staging,
)

# The status is 'loaded' or 'refused'. Only rejected files have a reason and csv_text.
_LEDGER_SCHEMA = """
    file_path string, status string, reason string, detail string, csv_text string,
    checked_at timestamp
"""
WEATHER_FILE_LEDGER = StagedTable("weather_files", _LEDGER_SCHEMA, "checked_at")
TRAFFIC_FILE_LEDGER = StagedTable("traffic_files", _LEDGER_SCHEMA, "checked_at")
LEDGERS = {"weather": WEATHER_FILE_LEDGER, "traffic": TRAFFIC_FILE_LEDGER}

# Ledger detail for a file that had zero bytes when loaded. A poller may still be writing it.
_EMPTY = "empty"

# Spark sizes tasks by compressed bytes, and parsed traffic files take many times that in memory.
# Traffic loads therefore derive their partition count from the uncompressed text size.
_TEXT_BYTES_PER_TASK = 16 << 20


def run_weather_landing_load(
    spark: SparkSession, landing: str, staging_path: str
) -> str:
    """Load pending weather files from ``landing`` and return the batch name."""
    staging = Staging(spark, staging_path)
    return load_weather_files(
        read_pending_files(landing, staging, WEATHER_FILE_LEDGER), staging
    )


def run_traffic_landing_load(
    spark: SparkSession,
    landing: str,
    staging_path: str,
    archive: DataFrame | None = None,
) -> str:
    """Load pending traffic file pairs from ``landing`` and return the batch name."""
    staging = Staging(spark, staging_path)
    files = read_pending_files(landing, staging, TRAFFIC_FILE_LEDGER)
    return load_traffic_files(files, staging, archive=archive)


def read_file_statuses(staging: Staging, ledger: StagedTable) -> DataFrame:
    """Return the latest ledger entry for each file."""
    return _get_latest_entries(staging.read(ledger))


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return first_per_group(
        entries.drop(PARTITION_DAY), ["file_path"], [desc("checked_at")]
    )


def read_loaded_pairs(staging: Staging) -> DataFrame:
    """Return each observation with its main file path and its coord file's vertex count."""
    pair = pair_name("file_path").alias("pair")
    return (
        staging.read(STAGED_TRAFFIC)
        .select("*", pair)
        .join(staging.read(STAGED_VERTICES).groupBy(pair).count(), "pair", "left")
        .select(
            "file_path", *TRAFFIC.columns, zeroifnull("count").alias("vertex_count")
        )
    )


def load_weather_files(
    files: DataFrame,
    staging: Staging,
    batch: str | None = None,
    remove_loaded: bool = True,
) -> str:
    """Append the records of all valid files without deduplicating, and return the batch name."""
    with working_copy(
        _validate_files(files, WEATHER), "landing", remove=remove_loaded
    ) as validated:
        records = validated.filter("refusal IS NULL").selectExpr(
            "inline(typed_rows)", "file_path"
        )
        entries = _build_new_ledger_entries(validated, staging, WEATHER_FILE_LEDGER)
        return staging.append(
            {STAGED_WEATHER: records, WEATHER_FILE_LEDGER: entries}, batch
        )


def load_traffic_files(
    files: DataFrame,
    staging: Staging,
    batch: str | None = None,
    archive: DataFrame | None = None,
) -> str:
    """Append pairs that pass type, primary key and foreign key checks, and return the batch name.

    ``archive`` holds observations that are stored outside ``staging`` but share its ID space.
    """
    stored = staging.read(STAGED_TRAFFIC).select("id", PARTITION_DAY)
    if archive is not None:
        stored = stored.union(archive.select("id", utc_date(EXTRACTED_AT)))

    with (
        _materialize_pairs(files) as (pairs, num_write_tasks),
        working_copy(
            _look_up_stored_ids(pairs.filter("refusal IS NULL"), stored), "ids"
        ) as id_lookups,
        working_copy(_validate_keys(id_lookups), "keys") as key_checks,
    ):
        validated = lookup_join(pairs, key_checks, ["pair"], "left").withColumn(
            "refusal", coalesce("refusal", "key_refusal")
        )
        accepted = validated.filter("refusal IS NULL")
        file_results = validated.selectExpr("inline(files)", "refusal")
        tables = {
            STAGED_TRAFFIC: accepted.selectExpr(
                "observation.*", "files[0].file_path AS file_path"
            ),
            STAGED_VERTICES: _build_vertex_rows(accepted),
            TRAFFIC_FILE_LEDGER: _build_new_ledger_entries(
                file_results, staging, TRAFFIC_FILE_LEDGER
            ),
        }
        return staging.append(tables, batch, num_write_tasks)


def load_unblocked_pairs(
    staging: Staging, batch: str, archive: DataFrame | None = None
) -> None:
    """Retry pairs whose missing parent was loaded by ``batch``, then their dependents in turn.

    Each iteration writes a batch named after ``batch``, so an interrupted run can be resumed.
    """
    current_batch = batch
    for iteration in itertools.count(1):
        parents = staging.read(STAGED_TRAFFIC, [current_batch]).selectExpr(
            "id AS detail"
        )
        current_batch = f"{batch}-freed-{iteration}"
        if current_batch in staging.batches():
            continue
        orphaned = staging.read(TRAFFIC_FILE_LEDGER).filter("reason = 'unknown_parent'")
        unblocked = orphaned.join(parents.hint("merge"), "detail", "left_semi").select(
            "file_path"
        )
        if unblocked.isEmpty():
            return
        latest_entries = _get_latest_entries(
            semi_join(staging.read(TRAFFIC_FILE_LEDGER), unblocked, ["file_path"])
        )
        files = latest_entries.filter("status = 'refused'").select(
            "file_path", "csv_text"
        )
        load_traffic_files(files, staging, current_batch, archive)


def find_pending_counterparts(files: DataFrame, staging: Staging) -> DataFrame:
    """Return files previously rejected as unpaired whose counterpart is in ``files``."""
    unpaired = staging.read(TRAFFIC_FILE_LEDGER).filter("reason = 'unpaired'")
    pair = pair_name("file_path").alias("pair")
    return (
        unpaired.select("file_path", "csv_text", pair)
        .join(files.select(pair), "pair", "left_semi")
        .join(files, "file_path", "left_anti")
        .dropDuplicates(["file_path"])
        .select("file_path", "csv_text")
    )


def read_pending_files(
    landing: str, staging: Staging, ledger: StagedTable
) -> DataFrame:
    """Read the landing files that have not been loaded yet or were empty when loaded."""
    if not staging.holds(ledger):
        return read_landing(staging.spark, landing)
    loaded = staging.read(ledger).filter(
        f"status = 'loaded' AND detail IS DISTINCT FROM '{_EMPTY}'"
    )
    return read_landing(staging.spark, landing, loaded)


def _rejection_struct(reason: str, detail: str = "NULL") -> Column:
    return expr(f"named_struct('reason', '{reason}', 'detail', string({detail}))")


def _validate_files(files: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse each file into ``typed_rows`` and record its first error, if any, in ``refusal``."""
    first_error = expr(
        """get(transform(faults, fault -> named_struct(
        'reason', fault.reason,
        'detail', concat('record ', fault.record_no, ', column ', fault.column_name))), 0)"""
    )
    rejection = when(is_valid_utf8("csv_text"), first_error).otherwise(
        _rejection_struct("bad_encoding")
    )
    return (
        parse_files(repartition_if_small(files), layout)
        .withColumn("refusal", rejection)
        .drop("faults")
    )


def _build_new_ledger_entries(
    files: DataFrame, staging: Staging, ledger: StagedTable
) -> DataFrame:
    """Build ledger entries for validated files, skipping duplicates of a file's latest entry."""
    entries = files.selectExpr(
        "file_path",
        "if(refusal IS NULL, 'loaded', 'refused') AS status",
        "refusal.reason",
        f"if(refusal IS NULL AND csv_text = '', '{_EMPTY}', refusal.detail) AS detail",
        "if(refusal IS NULL, NULL, csv_text) AS csv_text",
    ).withColumn("checked_at", lit(now()))
    if not staging.holds(ledger):
        return entries

    # An in-batch duplicate ('repeated') becomes 'already_stored' on retry, so treat them as equal.
    reason_key = "if(reason IN ('repeated', 'already_stored'), array('taken'), array(reason, detail))"
    result = expr(f"struct({reason_key} AS why, csv_text)").alias("verdict")
    latest_entries = _get_latest_entries(
        staging.read(ledger).filter(f"status = 'refused' OR detail = '{_EMPTY}'")
    )
    # Avoid a broadcast: these rows hold full file contents and are far larger than their disk size.
    previous = latest_entries.select("file_path", result).hint("merge")
    return (
        entries.select("*", result)
        .join(previous, previous.columns, "left_anti")
        .drop("verdict")
    )


@contextmanager
def _materialize_pairs(files: DataFrame) -> Iterator[tuple[DataFrame, int | None]]:
    """Yield a working copy of the paired files and their task count (None for small inputs).

    The source files are read once, and their total size is measured in the same pass.
    """
    metrics = Observation()
    size_expr = expr("sum(octet_length(concat_ws('', file_path, csv_text))) AS bytes")
    with working_copy(files.observe(metrics, size_expr), "texts") as snapshot:
        total_bytes = metrics.get["bytes"] or 0
        tasks = task_count(files.sparkSession, total_bytes, _TEXT_BYTES_PER_TASK)
        with working_copy(_pair_files(snapshot, tasks), "landing") as pairs:
            yield pairs, tasks if total_bytes > _TEXT_BYTES_PER_TASK else None


def _pair_files(files: DataFrame, tasks: int) -> DataFrame:
    """Pair and validate main and coord files, returning one row per pair or unpaired file.

    Key uniqueness and foreign keys are checked later. The ``files`` array has the main file first.
    """
    files = files.withColumns(
        {"pair": pair_name("file_path"), "kind": traffic_file_kind("file_path")}
    ).repartition(tasks, "pair")
    is_coord = col("kind") == VERTICES.file_kind

    def nest_columns(name: str, validated: DataFrame) -> DataFrame:
        file = struct("file_path", "csv_text").alias("file")
        return validated.select(
            "pair", struct(file, "kind", "typed_rows", "refusal").alias(name)
        )

    main_files = nest_columns("main", _validate_files(files.filter(~is_coord), TRAFFIC))
    coord_files = nest_columns(
        "coord", _validate_files(files.filter(is_coord), VERTICES)
    )
    rejection = coalesce(
        when(col("main.kind") != TRAFFIC.file_kind, _rejection_struct("unknown_kind")),
        when(expr("main IS NULL OR coord IS NULL"), _rejection_struct("unpaired")),
        "main.refusal",
        "coord.refusal",
        when(size("main.typed_rows") != 1, _rejection_struct("not_one_observation")),
        when(isnull("observation.id"), _rejection_struct("null_key")),
    )
    return (
        main_files.join(coord_files, "pair", "full")
        .withColumn("observation", get("main.typed_rows", 0))
        .select(
            "pair",
            expr("array_compact(array(main.file, coord.file))").alias("files"),
            "observation",
            col("coord.typed_rows").alias("vertices"),
            rejection.alias("refusal"),
        )
    )


def _look_up_stored_ids(pairs: DataFrame, stored: DataFrame) -> DataFrame:
    """Look up each pair's observation ID and parent IDs in ``stored``.

    Returns one row per pair with ``taken`` (its ID, if already stored), ``unknown`` (its lowest
    missing parent ID) and ``parents`` (all its stored parents).

    All referenced IDs are looked up together, so the stored IDs are scanned only once and only
    the referenced ones are sorted.
    """
    referenced_ids = pairs.withColumn("id", col("observation.id")).selectExpr(
        "pair",
        "files[0].file_path AS main_path",
        "id",
        "explode(array_union(array(id), array_compact(vertices.traffic_data_id))) AS parent",
    )
    stored_ids = stored.selectExpr(
        "lower(id) AS parent", PARTITION_DAY, "true AS is_stored"
    )
    stored_ids = lookup_join(
        stored_ids, referenced_ids.select("parent"), ["parent"], "left_semi"
    )
    aggregations = [
        "min(parent) FILTER (WHERE parent = id AND is_stored) AS taken",
        "min(parent) FILTER (WHERE parent != id AND is_stored IS NULL) AS unknown",
        f"collect_list(struct(parent, {PARTITION_DAY})) FILTER (WHERE is_stored) AS parents",
    ]
    return (
        attach(referenced_ids, stored_ids, ["parent"], "left")
        .groupBy("pair", "main_path", "id")
        .agg(*map(expr, aggregations))
    )


def _validate_keys(id_lookups: DataFrame) -> DataFrame:
    """Return pairs that have a key violation (``key_refusal``) or reference stored ``parents``."""
    first_path_per_id = (
        id_lookups.filter("taken IS NULL AND unknown IS NULL")
        .groupBy("id")
        .agg(F.min("main_path").alias("winner"))
    )
    key_rejection = (
        when(isnotnull("taken"), _rejection_struct("already_stored", "taken"))
        .when(isnotnull("unknown"), _rejection_struct("unknown_parent", "unknown"))
        .when(expr("main_path != winner"), _rejection_struct("repeated", "winner"))
    )
    return (
        attach(id_lookups, first_path_per_id, ["id"], "left")
        .select("pair", "parents", key_rejection.alias("key_refusal"))
        .filter("key_refusal IS NOT NULL OR size(parents) > 0")
    )


def _build_vertex_rows(pairs: DataFrame) -> DataFrame:
    """Explode vertices into their observation's date partition so daily rollups find them all."""
    pair_day = utc_date(f"observation.{EXTRACTED_AT}")
    stored_parent = expr(
        "get(filter(parents, stored -> stored.parent = traffic_data_id), 0)"
    )
    is_parent_in_pair = expr("traffic_data_id = observation.id")
    day = when(is_parent_in_pair, pair_day).otherwise(stored_parent[PARTITION_DAY])
    return pairs.selectExpr(
        "inline(vertices)",
        "get(files, 1).file_path AS file_path",
        "observation",
        "parents",
    ).select(*VERTICES.columns, "file_path", day.alias(PARTITION_DAY))
