"""Tests for review run outputs, reruns and failure recovery."""

import logging
import shutil
from datetime import date
from decimal import Decimal

import pytest

from shelfwork.operators.review import EmptyScopeError
from shelfwork.plans import priority, review_reports
from shelfwork.sources.review_files import (
    EXTRACT_SCHEMA,
    CorruptExtractError,
    ReviewArchive,
)
from shelfwork.sources.stored import REPLACE, StoredTable
from shelfwork.sources.tables import read_table
from tests.odd_tables import make_sale
from tests.support import (
    SimulatedCrash,
    assert_rows,
    rows,
    stop,
    write_rows,
    write_tables,
)

DAY, NEXT_DAY = date(2025, 3, 3), date(2025, 3, 4)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write a dataset where client 1 has four items with sales and client 2 has three without."""
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        client_roster=[(2, 1, "Active"), (3, 2, "Active")],
        catalog_entries=[
            (key, 1 if key < 4 else 2, asin, "Needs Review")
            for key, asin in enumerate("abcdzyx")
        ],
        entry_sales=[
            make_sale(key, amount) for key, amount in enumerate(["50", "30", "15", "5"])
        ],
        pick_history=[(7, "old", "", date(2024, 1, 1))],
        tracker_sheet=[
            (2, "1/1/2024", 9, "1", "1", "1"),
            (3, "", None, None, None, None),
            (4, " ", 8, "x", "", None),
        ],
    )


def test_rerun_overwrites_batch_and_later_run_excludes_its_items(
    spark, shop, tmp_path, caplog
):
    output = str(tmp_path)
    archive = ReviewArchive(spark, output)
    with caplog.at_level(logging.INFO, "shelfwork"):
        assert (
            priority.priority_items(spark, shop, run_date=DAY, output=output).count()
            == 3
        )
    assert "Exported 3 items as 'Top 95%'" in caplog.text
    assert archive.extracts.on(DAY).read().count() == 4

    priority.priority_items(
        spark, shop, run_date=DAY, share=Decimal("0.5"), output=output
    )
    assert_rows(archive.batches.on(DAY).read(), [(1, "a", "", DAY, "Top 50%")])
    assert "total_sales" not in archive.batches.on(DAY).read_part("rows").columns
    assert_rows(
        priority.priority_items(spark, shop, run_date=NEXT_DAY, output=output).select(
            "asin"
        ),
        ["b", "c"],
    )


def test_rerun_ignores_late_sales_and_scoped_runs_but_applies_historical_batches(
    spark, shop, tmp_path
):
    run_kwargs = {"run_date": DAY, "output": f"{tmp_path}/archive"}
    archive = ReviewArchive(spark, run_kwargs["output"])
    tables_dir = shutil.copytree(shop, tmp_path / "tables")
    initial_rows = rows(priority.priority_items(spark, shop, **run_kwargs))
    write_rows(
        tables_dir / "entry_sales.parquet",
        "entry_sales",
        [make_sale(3, "1000"), make_sale(0, "900")],
    )

    assert_rows(
        priority.priority_items_scoped(
            spark, str(tables_dir), only=[1], **run_kwargs
        ).select("asin"),
        ["d"],
    )
    assert (
        rows(archive.picks(DAY))
        == initial_rows
        == rows(priority.priority_items(spark, str(tables_dir), **run_kwargs))
    )
    assert len(archive.batches_before(NEXT_DAY)) == 2

    (tmp_path / "old").mkdir()
    (tmp_path / "old/good.csv").write_text("asin,client_id\na,1\n")
    (tmp_path / "old/keyless.csv").write_text("asin\nb\n")
    assert_rows(
        priority.priority_items(
            spark, shop, batch_files=f"{tmp_path}/old", **run_kwargs
        ).select("asin"),
        ["b", "c"],
    )
    assert_rows(
        archive.history_problems.on(DAY).read(),
        [("keyless.csv", 1, "asin", "no_key_column")],
    )


def test_extract_with_missing_file_raises(spark, shop, tmp_path):
    run_kwargs = {"run_date": DAY, "output": str(tmp_path)}
    extract_df = spark.createDataFrame(
        [(client_id, "", "", None) for client_id in range(100)], EXTRACT_SCHEMA
    )
    ReviewArchive(spark, str(tmp_path)).extract_or_compute(
        DAY, lambda: extract_df.repartition(4)
    )
    assert (
        priority.snapshot_or_compute(spark, shop, **run_kwargs).where("reused").count()
        == 100
    )
    next(tmp_path.rglob("*.parquet")).unlink()
    with pytest.raises(CorruptExtractError):
        priority.snapshot_or_compute(spark, shop, **run_kwargs)


def test_empty_client_scope_raises_before_writing(spark, shop, tmp_path):
    with pytest.raises(EmptyScopeError):
        priority.priority_items_scoped(
            spark, shop, only=[1], exclude=[1], output=str(tmp_path)
        )
    with pytest.raises(EmptyScopeError):
        priority.priority_items(spark, shop, exclude=[1, 2], output=str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_restart_reruns_only_incomplete_monthly_runs(
    spark, shop, tmp_path, monkeypatch
):
    original_export = ReviewArchive.export
    run_kwargs = {"run_dates": [DAY, NEXT_DAY], "share": "0.6", "output": str(tmp_path)}

    def export_first_run_only(archive, picks_df, run_date, share):
        return (
            original_export(archive, picks_df, run_date, share)
            if run_date == DAY
            else stop()
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ReviewArchive, "export", export_first_run_only)
        priority.priority_monthly_runs(spark, shop, **run_kwargs)
    runs_df = priority.priority_monthly_runs(spark, shop, **run_kwargs)
    assert_rows(runs_df, [(DAY, 1, "a", 50, ""), (NEXT_DAY, 1, "b", 30, "")])
    assert len(list((tmp_path / "batches" / str(DAY)).iterdir())) == 1


def test_partial_extract_is_recomputed_and_corrupt_extract_raises(spark, tmp_path):
    archive = ReviewArchive(spark, str(tmp_path))
    extract_df = spark.createDataFrame(
        [(1, ' "ö" ', "", None)], EXTRACT_SCHEMA
    ).coalesce(1)
    with pytest.raises(SimulatedCrash), archive.extracts.on(DAY).change(
        REPLACE
    ) as commit:
        stop(commit.write(extract_df.limit(0)))

    assert archive.extract_or_compute(DAY, lambda: extract_df)[1] is False
    saved_df, reused = archive.extract_or_compute(DAY, stop)
    assert reused and rows(saved_df) == rows(extract_df)

    (data_file,) = tmp_path.glob("extracts/*/000002-*/rows/*.parquet")
    data_file.write_text("damage made up for the test")
    with pytest.raises(CorruptExtractError):
        archive.extract_or_compute(DAY, stop)


def test_worklist_adds_each_run_date_once_after_existing_dated_rows(
    spark, shop, tmp_path
):
    for run_date, line_no in ((DAY, 4), (NEXT_DAY, 5), (DAY, 4)):
        posted_df = priority.priority_tracker(
            spark, shop, run_date=run_date, output=str(tmp_path)
        )
        assert_rows(posted_df, [(f"{run_date:%m/%d/%Y}", 1, 95, 1, 3, line_no)])
    stored_df = StoredTable(spark, f"{tmp_path}/worklist").read()
    assert sorted(row.sheet_row for row in stored_df.collect()) == [2, 3, 4, 5, 6]
    assert rows(stored_df.where("line_no IS NULL").drop("line_no")) == rows(
        read_table(spark, shop, "tracker_sheet")
    )


def test_csv_extract_is_filtered_by_client_and_invalid_lines_are_quarantined(
    spark, shop, tmp_path
):
    lines = [
        "header",
        "1,,a,60",
        "1,,a,60",
        "7,Sales Report,old,1",
        "",
        "2,Sales Report,b,",
    ]
    lines += [",x,c,1", "1,x", "1,x,d,$"]  # Deliberately malformed lines
    (tmp_path / "edited.CSV").write_text("\n".join(lines))
    run_kwargs = {
        "extract": f"{tmp_path}/edited.CSV",
        "run_date": DAY,
        "output": f"{tmp_path}/archive",
    }

    picks_df = priority.priority_items_from_extract(spark, shop, **run_kwargs)
    assert_rows(picks_df, [(1, "a", 60, ""), (2, "b", 0, "OWN ITEM")])
    invalid_df = (
        ReviewArchive(spark, run_kwargs["output"])
        .unusable_lines.on(DAY)
        .read()
        .drop("line")
    )
    assert_rows(
        invalid_df,
        [
            ("edited.CSV", 7, "no_client"),
            ("edited.CSV", 8, "ragged"),
            ("edited.CSV", 9, "bad_value"),
        ],
    )
    scoped_df = priority.priority_items_from_extract(
        spark, shop, only=[1, 2], exclude=[1], **run_kwargs
    )
    assert_rows(scoped_df, [(2, "b", 0, "OWN ITEM")])


def test_extract_format_is_inferred_from_file_extension(spark, shop, tmp_path):
    priority.review_candidates(spark, shop).write.parquet(f"{tmp_path}/saved.parquet")
    picks_df = priority.priority_items_from_extract(
        spark, shop, extract=f"{tmp_path}/saved.parquet"
    )
    assert_rows(picks_df.select("asin"), ["a", "b", "c"])
    with pytest.raises(ValueError, match="saved.xlsx"):
        priority.priority_items_from_extract(spark, shop, extract="saved.xlsx")


def test_batch_files_are_unioned_by_name_and_errors_are_reported(spark, shop, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        'Notes,Extra,asin,client_id\n"x, y",1,A,1\n,,B,one\n'
    )
    (tmp_path / "in/b.csv").write_text("Client ID,asin\n2,B\n")
    history_df = priority.union_history(
        spark, shop, batch_files=f"{tmp_path}/in", output=f"{tmp_path}/out"
    )
    assert_rows(
        history_df,
        [("a.csv", 1, "A", None, "x, y"), ("pick_history", 7, "old", "", None)],
    )
    errors_df = StoredTable(spark, f"{tmp_path}/out").read().drop("line")
    assert_rows(errors_df, [("a.csv", 3, "bad_value"), ("b.csv", 1, "no_key_column")])


def test_fallback_limits_items_but_counts_all_candidates(spark, shop):
    assert_rows(
        review_reports.fallback_review_items(spark, shop, items_per_client=2),
        [(2, "x", 3), (2, "y", 3)],
    )
