"""Review jobs: select priority items for each client, export them, and rank the clients.

Runs that share an `output` directory are incremental: an exported batch becomes part of the pick history
for all later run dates. If `output` is omitted, the job writes to a new directory in shared scratch storage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.delimited import get_field_by_name
from shelfwork.functions.logic import before, compute_once
from shelfwork.functions.money import as_share
from shelfwork.operators import records, review, worklist
from shelfwork.operators.joins import lookup_join
from shelfwork.operators.records import OPEN_QUOTE, RAGGED
from shelfwork.operators.share import DEFAULT_SHARE
from shelfwork.sources.review_files import (
    ReviewArchive,
    Worklist,
    read_batch_files,
    read_csv,
    read_extract,
)
from shelfwork.sources.stored import StoredTable
from shelfwork.sources.tables import read_table
from shelfwork.sources.workspace import materialize_as_table, new_scratch_path

RUN_DATE = date(2025, 1, 6)
MONTHLY_RUN_DATES = (date(2024, 12, 1), date(2025, 1, 1), date(2025, 2, 1))
REVIEW_HEADERS = {
    **{name: name for name in review.CANDIDATE_COLUMNS},
    "vc_status": "VC Status",
    "notes": "Notes",
}


def active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients marked as active in the roster."""
    return review.active_clients(read_table(spark, data_dir, "client_roster"))


def catalog_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalog row with its lifetime sales, including rows with no sales."""
    catalog = read_table(spark, data_dir, "catalog_entries")
    return review.catalog_sales(catalog, read_table(spark, data_dir, "entry_sales"))


def review_candidates(
    spark: SparkSession, data_dir: str, *, loaded_before: date | None = None
) -> DataFrame:
    """Aggregate lifetime sales for active clients' unreviewed items, with an optional load date cutoff."""
    return _load_candidates(
        spark, data_dir, active_clients(spark, data_dir), loaded_before
    )


def open_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates that are not in the pick history, flagging each client's own items."""
    history = read_table(spark, data_dir, "pick_history")
    return review.flag_own_items(
        review.exclude_history(review_candidates(spark, data_dir), history)
    )


def current_picks(
    spark: SparkSession, data_dir: str, *, share: Decimal = DEFAULT_SHARE
) -> DataFrame:
    """Preview the items a review run would select now, without writing any output."""
    return review.pick_items(
        review_candidates(spark, data_dir),
        read_table(spark, data_dir, "pick_history"),
        share,
    )


def priority_items(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    share: Decimal = DEFAULT_SHARE,
    exclude: Sequence[int] | None = None,
    batch_files: str | None = None,
    multiline: bool = False,
    loaded_before: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export a batch with each active client's own items and the items in its top share of unreviewed sales.

    Candidates are saved as the extract for `run_date`, using `loaded_before` as an optional sales load cutoff.
    Rerunning the same date reuses the extract and overwrites the batch, so late-arriving sales have no effect.
    Legacy CSV batches in the `batch_files` directory also count as pick history; parse errors are written to
    `history_problems`. Set `multiline` to allow line breaks in quoted CSV fields.
    """
    excluded = _client_ids_to_df(spark, exclude)
    review.require_clients(
        review.scope_clients(active_clients(spark, data_dir), exclude=excluded)
    )
    compute_candidates = partial(
        review_candidates, spark, data_dir, loaded_before=loaded_before
    )
    return _run_review(
        _open_archive(spark, output),
        data_dir,
        compute_candidates,
        run_date,
        share,
        batch_files,
        multiline,
        excluded,
    )


def priority_items_scoped(
    spark: SparkSession,
    data_dir: str,
    *,
    only: Sequence[int] | None = None,
    exclude: Sequence[int] | None = None,
    marketplace: str = "com",
    run_date: date = RUN_DATE,
    share: Decimal = DEFAULT_SHARE,
    batch_files: str | None = None,
    multiline: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Run the review for the specified clients, regardless of their roster status.

    `only` defaults to all accounts in `marketplace`, and `exclude` to the internal accounts. Each client
    scope has its own extract and batch per run date.
    """
    accounts = read_table(spark, data_dir, "client_accounts").withColumnRenamed(
        "id", "client_id"
    )
    included = (
        accounts.where(F.col("tld") == marketplace)
        if only is None
        else _client_ids_to_df(spark, only)
    )
    excluded = (
        accounts.where(F.col("internal_client") == 1)
        if exclude is None
        else _client_ids_to_df(spark, exclude)
    )
    scope = review.scope_clients(included.select("client_id"), exclude=excluded)
    compute_candidates = partial(
        _load_candidates, spark, data_dir, review.require_clients(scope)
    )
    scope_name = _scope_name(
        marketplace if only is None else only,
        "internal" if exclude is None else exclude,
    )
    return _run_review(
        _open_archive(spark, output, scope_name),
        data_dir,
        compute_candidates,
        run_date,
        share,
        batch_files,
        multiline,
    )


def priority_items_from_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    extract: str,
    only: Sequence[int] | None = None,
    exclude: Sequence[int] | None = None,
    run_date: date = RUN_DATE,
    share: Decimal = DEFAULT_SHARE,
    batch_files: str | None = None,
    multiline: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Select items from a saved CSV or Parquet extract instead of the catalog and sales tables.

    The extract may have been edited manually to set its clients and statuses, so the roster filter is not applied.
    """
    is_scoped = only is not None or exclude is not None
    archive = _open_archive(
        spark,
        output,
        _scope_name(only or "extract", exclude or ()) if is_scoped else None,
    )
    candidates, rejected_lines = read_extract(spark, extract, multiline)
    if is_scoped:
        scoped_candidates = review.scope_clients(
            candidates,
            _client_ids_to_df(spark, only),
            _client_ids_to_df(spark, exclude),
        )
        candidates = review.require_clients(scoped_candidates)
    picks = review.pick_items(
        candidates,
        _history(spark, data_dir, archive, run_date, batch_files, multiline),
        share,
    )
    archive.unusable_lines.on(run_date).replace(rejected_lines)
    return archive.export(picks, run_date, share)


def priority_monthly_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dates: Sequence[date] = MONTHLY_RUN_DATES,
    share: Decimal = DEFAULT_SHARE,
    output: str | None = None,
) -> DataFrame:
    """Backfill review runs using the sales loaded before each run date, skipping completed runs."""
    archive, run_dates = _open_archive(spark, output), sorted(set(run_dates))
    if pending_dates := [
        run_date for run_date in run_dates if not archive.batches.on(run_date).exists()
    ]:
        scope = review.require_clients(active_clients(spark, data_dir))
        catalog, sales = (
            read_table(spark, data_dir, name)
            for name in ("catalog_entries", "entry_sales")
        )
        for run_date, candidates in review.candidates_as_of(
            catalog, sales, scope, pending_dates
        ).items():
            picks = review.pick_items(
                candidates, _history(spark, data_dir, archive, run_date), share
            )
            archive.export(picks, run_date, share)
    batches = (
        archive.picks(run_date).select(F.lit(run_date).alias("run_date"), "*")
        for run_date in run_dates
    )
    return reduce(DataFrame.unionByName, batches)


def snapshot_or_compute(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    loaded_before: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return the extract for `run_date`, computing and saving it if missing; `reused` is true if it already existed."""
    compute_candidates = partial(
        review_candidates, spark, data_dir, loaded_before=loaded_before
    )
    extract, reused = _open_archive(spark, output).extract_or_compute(
        run_date, compute_candidates
    )
    return extract.withColumn("reused", F.lit(reused))


def union_history(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_files: str,
    multiline: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Union the pick history with legacy CSV batches, writing parse errors to `output`."""
    picks, parse_errors = read_batch_files(spark, batch_files, multiline)
    StoredTable(spark, output or new_scratch_path(spark, "history-problems")).replace(
        parse_errors
    )
    history = read_table(spark, data_dir, "pick_history").drop("batch_date")
    return review.union_history(
        [picks, history.withColumn("source", F.lit("pick_history"))]
    )


def scan_multiline_csv(
    spark: SparkSession,
    source: str,
    *,
    columns: Mapping[str, str] = REVIEW_HEADERS,
    output: str | None = None,
) -> DataFrame:
    """Read CSV files into string columns, one row per data record, allowing line breaks in quoted fields.

    `columns` maps output column names to CSV headers. A record with the wrong field count or an unclosed quote
    gets null values and an `error`, and is written to `output` with its file name, starting line and raw text.
    """
    raw_records = materialize_as_table(read_csv(spark, source, multiline=True))
    with_headers = lookup_join(
        raw_records, records.csv_headers(raw_records), ["file_name"]
    )
    fields, headers = F.col("fields"), F.col("names")
    error = F.when(F.col(OPEN_QUOTE), OPEN_QUOTE).when(
        F.array_size(fields) != F.array_size(headers), RAGGED
    )
    parsed = with_headers.withColumn(
        "fields", compute_once(records.split_csv_fields(raw_records))
    ).withColumn("problem", error)
    StoredTable(spark, output or new_scratch_path(spark, "unusable-records")).replace(
        records.rejected(parsed)
    )

    is_valid = F.col("problem").isNull()
    value_columns = (
        F.when(is_valid, get_field_by_name(fields, headers, header)).alias(name)
        for name, header in columns.items()
    )
    data_rows = parsed.where("record_no > 0 AND NOT is_continued")
    return data_rows.select(
        "file_name", "record_no", *value_columns, F.col("problem").alias("error")
    )


def rank_clients(
    spark: SparkSession, data_dir: str, *, share: Decimal = DEFAULT_SHARE
) -> DataFrame:
    """Rank clients by the mean sales of the items a review run would select for them."""
    return worklist.rank_clients(
        worklist.client_summary(current_picks(spark, data_dir, share=share))
    )


def priority_tracker(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    share: Decimal = DEFAULT_SHARE,
    output: str | None = None,
) -> DataFrame:
    """Append the ranked clients to the stored worklist, once per run date, and return their rows.

    Uses the exported batch for `run_date` if it exists; otherwise computes the picks a run would export.
    """
    output = output or new_scratch_path(spark, "review")
    archive = ReviewArchive(spark, output)

    def compute_client_ranking() -> DataFrame:
        if archive.batches.on(run_date).exists():
            picks = archive.picks(run_date)
        else:
            history = _history(spark, data_dir, archive, run_date)
            picks = review.pick_items(
                review_candidates(spark, data_dir), history, share
            )
        return worklist.rank_clients(worklist.client_summary(picks))

    sheet = read_table(spark, data_dir, "tracker_sheet")
    return Worklist(spark, f"{output}/worklist", sheet).post(
        run_date, compute_client_ranking
    )


def scan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manually maintained worklist into typed records, counting the invalid cells in each row."""
    return worklist.parse_sheet_records(read_table(spark, data_dir, "tracker_sheet"))


def _run_review(
    archive: ReviewArchive,
    data_dir: str,
    compute_candidates: Callable[[], DataFrame],
    run_date: date,
    share: Decimal,
    batch_files: str | None,
    multiline: bool,
    excluded: DataFrame | None = None,
) -> DataFrame:
    share = as_share(share)
    extract, _ = archive.extract_or_compute(run_date, compute_candidates)
    history = _history(
        archive.spark, data_dir, archive, run_date, batch_files, multiline
    )
    picks = review.pick_items(
        review.scope_clients(extract, exclude=excluded), history, share
    )
    return archive.export(picks, run_date, share)


def _load_candidates(
    spark: SparkSession,
    data_dir: str,
    scope: DataFrame,
    loaded_before: date | None = None,
) -> DataFrame:
    sales = read_table(spark, data_dir, "entry_sales")
    if loaded_before:
        sales = sales.where(before("loaded_at", loaded_before))
    return review.review_candidates(
        read_table(spark, data_dir, "catalog_entries"), sales, scope
    )


def _history(
    spark: SparkSession,
    data_dir: str,
    archive: ReviewArchive,
    run_date: date,
    batch_files: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    batches = [
        read_table(spark, data_dir, "pick_history"),
        *archive.batches_before(run_date),
    ]
    if batch_files:
        picks, parse_errors = read_batch_files(spark, batch_files, multiline)
        archive.history_problems.on(run_date).replace(parse_errors)
        batches.append(picks)
    return review.union_history(batches)


def _open_archive(
    spark: SparkSession, output: str | None, scope: str | None = None
) -> ReviewArchive:
    return ReviewArchive(spark, output or new_scratch_path(spark, "review"), scope)


def _scope_name(included: str | Sequence[int], excluded: str | Sequence[int]) -> str:
    """Hash the include and exclude filters, each given as client IDs or a rule name, into a stable scope name."""
    filters = [
        spec if isinstance(spec, str) else sorted(set(spec))
        for spec in (included, excluded)
    ]
    return hashlib.sha256(repr(filters).encode()).hexdigest()[:16]


def _client_ids_to_df(
    spark: SparkSession, ids: Sequence[int] | None
) -> DataFrame | None:
    return (
        None
        if ids is None
        else spark.createDataFrame(
            [(client_id,) for client_id in ids], "client_id bigint"
        )
    )
