"""File inputs and outputs of a review run: extracts, exported batches and the worklist."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwork.functions.logic import all_of
from shelfwork.functions.money import TOTAL_TYPE, as_share
from shelfwork.operators import records
from shelfwork.operators.csv_records import whole_records
from shelfwork.operators.review import CANDIDATE_COLUMNS, PICK_KEY
from shelfwork.sources import folders
from shelfwork.sources.stored import REPLACE, DatedTables, StoredTable
from shelfwork.sources.tables import SCHEMAS
from shelfwork.sources.text_files import read_lines
from shelfwork.sources.workspace import create_empty_df

log = logging.getLogger(__name__)

EXTRACT_SCHEMA = (
    "client_id bigint, track_item string, asin string, total_sales decimal(28,2)"
)
PICKS_SCHEMA = (
    "client_id bigint, asin string, total_sales decimal(28,2), vc_status string"
)
BATCH_SCHEMA = f"{SCHEMAS['pick_history']}, batch_label string"

_CSV_EXTRACT_SCHEMA = (
    "client_id bigint, track_item string, asin string, total_sales decimal(18,2)"
)
_BATCH_FILE_SCHEMA = "client_id bigint, asin string, `VC Status` string, Notes string"


class CorruptExtractError(RuntimeError):
    """Raised when a saved extract fails verification. Recomputing it would silently change a past run."""


def read_csv(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Read CSV files as numbered lines, or with `multiline` as records whose quoted fields may contain line breaks."""
    return (
        whole_records(read_lines(spark, path, line_end="\n"))
        if multiline
        else read_lines(spark, path)
    )


def read_extract(
    spark: SparkSession, path: str, multiline: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read a `.csv` or `.parquet` extract (a file or directory) and return (candidates, rejected lines).

    Candidates retain file_name and line_no to distinguish duplicate lines.
    """
    suffix = path.rstrip("/").rpartition(".")[2].lower()
    if suffix == "csv":
        lines = read_csv(spark, path, multiline)
        parsed = records.parse_records_by_position(
            lines,
            StructType.fromDDL(_CSV_EXTRACT_SCHEMA),
            records.split_csv_fields(lines),
        )
    elif suffix == "parquet":
        parsed = (
            spark.read.schema(EXTRACT_SCHEMA)
            .parquet(path)
            .select(
                "*",
                "_metadata.file_name",
                (F.col("_metadata.row_index") + 1).alias("line_no"),
            )
        )
        parsed = parsed.unionByName(
            create_empty_df(spark, records.REJECTED_SCHEMA), allowMissingColumns=True
        )
    else:
        raise ValueError(
            f"an extract is a .csv or .parquet file or folder, not {path!r}"
        )
    parsed = parsed.withColumn(
        "problem",
        F.coalesce("problem", F.when(F.col("client_id").isNull(), "no_client")),
    )
    return records.filter_valid_records(parsed).select(
        *CANDIDATE_COLUMNS, "file_name", "line_no"
    ), records.rejected(parsed)


def read_batch_files(
    spark: SparkSession, path: str, multiline: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read manually maintained CSV batches, mapping columns by header, and return (picks, rejected lines).

    A file missing either key column is reported once, on its first line, and contributes no picks.
    """
    lines = read_csv(spark, path, multiline)
    valid_headers = records.csv_headers(lines).where(
        all_of(F.array_contains("names", key) for key in PICK_KEY)
    )
    parsed = records.parse_records_by_name(
        lines, valid_headers, StructType.fromDDL(_BATCH_FILE_SCHEMA)
    )
    invalid_headers = lines.where(F.col("line_no") == 1).join(
        valid_headers, "file_name", "left_anti"
    )
    picks = records.filter_valid_records(parsed).select(
        F.col("file_name").alias("source"),
        *PICK_KEY,
        F.col("VC Status").alias("vc_status"),
        F.col("Notes").alias("notes"),
    )
    invalid_headers = invalid_headers.withColumn("problem", F.lit("no_key_column"))
    return picks, records.rejected(parsed).union(records.rejected(invalid_headers))


class ReviewArchive:
    """A directory shared by review runs, with one extract and one exported batch per run date.

    Runs for a subset of clients write to a separate `scope` subdirectory and never overwrite a full run's output.
    """

    def __init__(
        self, spark: SparkSession, folder: str, scope: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        scope_dir = f"{folder}/scopes/{scope}" if scope else folder
        self.extracts = DatedTables(spark, f"{scope_dir}/extracts", EXTRACT_SCHEMA)
        self.batches = DatedTables(spark, f"{scope_dir}/batches", BATCH_SCHEMA)
        self.unusable_lines = DatedTables(
            spark, f"{scope_dir}/unusable_lines", records.REJECTED_SCHEMA
        )
        self.history_problems = DatedTables(
            spark, f"{scope_dir}/history_problems", records.REJECTED_SCHEMA
        )

    def extract_or_compute(
        self, run_date: date, compute: Callable[[], DataFrame]
    ) -> tuple[DataFrame, bool]:
        """Return the date's extract and whether it already existed. A missing or uncommitted extract is computed."""
        extract = self.extracts.on(run_date)
        if not extract.exists():
            return extract.replace(compute()), False
        try:
            extract.verify()
        except Exception as error:
            raise CorruptExtractError(
                f"the extract in {extract.folder} is incomplete or damaged"
            ) from error
        return extract.read(), True

    def export(self, picks: DataFrame, run_date: date, share: Decimal) -> DataFrame:
        """Write the picks as the batch for `run_date`, overwriting any existing one, and return the stored picks.

        The batch goes to the review team and excludes sales figures, which are stored in the `picks` side output.
        """
        label = f"Top {(as_share(share) * 100).normalize():f}%"
        with self.batches.on(run_date).change(REPLACE) as commit:
            stored_picks = commit.write(picks, "picks")
            batch_columns = {"batch_date": F.lit(run_date), "batch_label": F.lit(label)}
            batch = commit.write(
                stored_picks.drop("total_sales").withColumns(batch_columns)
            )
        log.info(
            "Exported %d items as %r for %s to %s",
            batch.count(),
            label,
            run_date,
            commit.path,
        )
        return stored_picks

    def picks(self, run_date: date) -> DataFrame:
        """Return the picks of an exported batch with their sales."""
        return self.batches.on(run_date).read_part("picks", PICKS_SCHEMA)

    def batches_before(self, run_date: date) -> list[DataFrame]:
        """Return batches from all scopes dated strictly before `run_date`, so reruns select the same picks."""
        scopes = [None, *folders.list_names(self.spark, f"{self.folder}/scopes")]
        archives = (ReviewArchive(self.spark, self.folder, scope) for scope in scopes)
        return [
            table.read()
            for archive in archives
            for table in archive.batches.before(run_date)
        ]


class Worklist:
    """A stored copy of the worklist sheet. Posted rows also record their target line number in the sheet."""

    def __init__(self, spark: SparkSession, folder: str, sheet: DataFrame) -> None:
        self.table = StoredTable(
            spark, folder, f"{SCHEMAS['tracker_sheet']}, line_no bigint"
        )
        self.sheet = sheet

    def post(
        self, run_date: date, get_ranked_clients: Callable[[], DataFrame]
    ) -> DataFrame:
        """Append the ranked clients for `run_date` unless it was already posted, and return that date's rows."""
        if not self.table.exists():
            self.table.replace(
                self.sheet.withColumn("line_no", F.lit(None).cast("long"))
            )
        date_text = run_date.strftime("%m/%d/%Y")
        if all(commit.label != run_date.isoformat() for commit in self.table.changes()):
            self.table.append(
                self._as_cells(get_ranked_clients(), date_text),
                label=run_date.isoformat(),
            )
        posted = self.table.read().where(
            (F.col("date_assigned") == date_text) & F.col("line_no").isNotNull()
        )
        return posted.select(
            "date_assigned",
            "client_id",
            F.col("potential_sales").try_cast(TOTAL_TYPE),
            F.col("priority_rank").try_cast("int"),
            F.col("item_count").try_cast("long"),
            "line_no",
        )

    def _as_cells(self, ranked_clients: DataFrame, date_text: str) -> DataFrame:
        """Format sheet rows. `line_no` continues after the header and dated rows; `sheet_row` after all stored rows."""
        dated_count, last_row = (
            self.table.read()
            .agg(F.count_if(F.col("date_assigned") != ""), F.max("sheet_row"))
            .first()
        )
        rank = F.col("priority_rank").cast("long")
        return ranked_clients.select(
            (rank + (last_row or 1)).alias("sheet_row"),
            F.lit(date_text).alias("date_assigned"),
            "client_id",
            *(
                F.col(name).cast("string")
                for name in ("potential_sales", "priority_rank", "item_count")
            ),
            (rank + 1 + dated_count).alias("line_no"),
        )
