"""Tests for text file import/export and landed pages. All corrupted lines are synthetic."""

from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.builders import (
    at,
    make_df,
    month,
    month_pages,
    page,
    collect_sorted_rows,
    make_series_rows,
    make_store_df,
)
from tests.comparing import assert_same_rows
from tierseries.model import CATALOG_FILE_SCHEMA
from tierseries.operators.catalog import parse_valid_catalog
from tierseries.operators.saved_files import union_saved_files
from tierseries.plans import maintenance
from tierseries.sources import documents, landing, text_files
from tierseries.sources.documents import write_documents
from tierseries.sources.tables import Tables


def get_rejected_file_names(warehouse):
    return [
        path.rpartition("/")[2]
        for (path,) in collect_sorted_rows(warehouse.rejected_files.read())
    ]


def test_year_export_sorts_by_time_and_preserves_other_years(spark, tmp_path):
    rows = make_series_rows(at("2023-12-31 23:00"), [1, -12, None, -105], tier="P")
    maintenance.export_years(
        make_store_df(spark, make_series_rows(rows[0][1], [5, 5])), str(tmp_path)
    )
    summary_df = maintenance.export_years(
        make_store_df(spark, rows[:0:-1]), str(tmp_path)
    )

    assert collect_sorted_rows(summary_df, "file_year", "n_lines") == [(2024, 2)]
    assert {path.name: path.read_text() for path in (tmp_path / "0").iterdir()} == {
        "1_2023.txt": "Date\tValues\tdatatype\n2023-12-31 23:00:00\t5\tF\n",
        "1_2024.txt": "Date\tValues\tdatatype\n"
        "2024-01-01 00:00:00\t-12\tP\n2024-01-01 02:00:00\t-105\tP\n",
    }


def test_export_import_round_trip_preserves_readings(
    spark, awkward_dir, warehouse, tmp_path
):
    readings_df = Tables(spark, awkward_dir).readings().drop("fetched_at")
    export_dir = str(tmp_path / "export")
    maintenance.export_years(readings_df, export_dir)
    maintenance.import_year_files(
        text_files.read_year_files(spark, export_dir), warehouse
    )
    assert_same_rows(
        warehouse.store.readings().drop("fetched_at"), readings_df.toArrow()
    )
    assert warehouse.rejected_lines.read().isEmpty()


def test_flat_folder_import_quarantines_invalid_lines(spark, warehouse, tmp_path):
    invalid_lines = [
        "2021-01-01 00:00:00\t1\tF",
        "2020-01-01 02:00:00\tNaN\tF",
        "2020-01-01 02:30:00\t1\tF",
        "2020-01-01 02:00:00\t1\tF\textra",
        "2020-01-01 0",
    ]
    valid_suffixes = [
        "00:00:00\t-1\tF",
        "00:00:00\t-12.0\tRT",
        "01:00:00\t3\tF",
        "01:00:00\t9999\tF",
    ]
    lines = [
        "Date\tValues\tdatatype",
        *[f"2020-01-01 {suffix}" for suffix in valid_suffixes],
        "",
        *invalid_lines,
    ]
    import_dir = tmp_path / "old"
    import_dir.mkdir()
    (import_dir / "index_2020.txt").write_bytes("\r\n".join(lines).encode())
    (import_dir / "notes.txt").write_text("not a year")

    for _ in range(2):
        maintenance.import_year_folder(str(import_dir), warehouse, series_id=7)
    assert collect_sorted_rows(warehouse.store.readings()) == [
        (7, at("2020-01-01"), -12, "RT", None)
    ]
    expected_rejects = [
        (7, 2020, line_no, line) for line_no, line in enumerate(invalid_lines, start=7)
    ]
    assert (
        collect_sorted_rows(warehouse.rejected_lines.read().drop("path"))
        == expected_rejects
    )
    assert get_rejected_file_names(warehouse) == ["notes.txt"]

    maintenance.import_year_folder(str(import_dir), warehouse)
    assert get_rejected_file_names(warehouse) == ["index_2020.txt", "notes.txt"]


def test_series_folder_can_be_imported_standalone(spark, warehouse, tmp_path):
    readings_df = make_store_df(
        spark, make_series_rows(at("2023-12-31 23:00"), [-0.0, -12], series=7)
    )
    catalog_rows = [(7, "P", "2023-01", "2023-12"), (7, "F", "2020-01", "2022-12")]
    catalog_df = parse_valid_catalog(make_df(spark, CATALOG_FILE_SCHEMA, catalog_rows))
    maintenance.export_series_folders(
        readings_df, catalog_df, str(tmp_path / "out"), prefix="index"
    )

    series_dir = tmp_path / "out/0/7"
    assert {path.name: path.read_text() for path in series_dir.iterdir()} == {
        "index_2023.txt": "Date\tValues\tdatatype\n2023-12-31 23:00:00\t0\tF\n",
        "index_2024.txt": "Date\tValues\tdatatype\n2024-01-01 00:00:00\t-12\tF\n",
        "datatype_intervals.txt": "datatype,starttime,endtime\n"
        "F,2020-01,2022-12\nP,2023-01,2023-12\n",
    }
    maintenance.import_year_folder(str(series_dir), warehouse)
    assert collect_sorted_rows(warehouse.store.readings()) == collect_sorted_rows(
        readings_df
    )
    assert get_rejected_file_names(warehouse) == []


def test_month_import_tags_rows_with_file_kind(spark, warehouse, tmp_path):
    import_dir = tmp_path / "old"
    content_prefix = "Date\tvalue\n2024-02-01 00:00:00"
    import_dir.mkdir()
    (import_dir / "index_2024_2_realtime.txt").write_text(
        f"{content_prefix}\t1\n2024-02-01 01:00:00\t2.0\n"
    )
    (import_dir / "index_2024_2_lastmonth.txt").write_text(
        f"{content_prefix}\t\n2024-03-01 00:00:00\t3\n"
    )
    (import_dir / "index_2024_13_realtime.txt").write_text(f"{content_prefix}\t4\n")

    hours_df = maintenance.import_month_folder(str(import_dir), warehouse, series_id=7)
    assert collect_sorted_rows(hours_df) == [
        (7, at("2024-02-01 00:00"), None, "last"),
        (7, at("2024-02-01 01:00"), 2, "current"),
    ]
    assert get_rejected_file_names(warehouse) == ["index_2024_13_realtime.txt"]
    ((line_no, path),) = collect_sorted_rows(
        warehouse.rejected_lines.read(), "line_no", "path"
    )
    assert line_no == 3 and path.endswith("/old/index_2024_2_lastmonth.txt")

    readers = (text_files.read_year_files, text_files.read_month_files)
    file_dfs = [
        read(spark, str(import_dir), 7).filter(text_files.has_valid_path())
        for read in readers
    ]
    union_df = union_saved_files(*file_dfs)
    assert collect_sorted_rows(union_df, "value_nt", "origin") == [
        (1, "current"),
        (2, "current"),
    ]


def test_month_export_keeps_missing_hours_and_overwrites_files(spark, tmp_path):
    for value in (1, -12):
        pages_df = month_pages(
            spark, page(1, month("2024-02"), {at("2024-02-01 01:00"): value})
        )
        maintenance.export_recent_months(pages_df, date(2024, 3, 20), str(tmp_path))

    (file,) = (tmp_path / "0/1").iterdir()
    lines = file.read_text().splitlines()
    assert (file.name, len(lines)) == ("series_2024_2_lastmonth.txt", 697)
    assert lines[:3] == [
        "Date\tvalue",
        "2024-02-01 00:00:00\t",
        "2024-02-01 01:00:00\t-12",
    ]


def test_export_after_month_rollover_has_no_duplicate_hours(spark, tmp_path):
    for value, today in enumerate([date(2024, 3, 20), date(2024, 4, 2)]):
        pages_df = month_pages(spark, page(1, month("2024-03"), value))
        lines_df = maintenance.export_recent_months(pages_df, today, str(tmp_path))
        assert collect_sorted_rows(lines_df.groupBy("value_nt").count()) == [
            (value, 744)
        ]


def test_reexport_clears_years_whose_readings_were_deleted(spark, tmp_path):
    def export(catalog_rows, *values_by_series):
        start = at("2023-12-31 23:00")
        rows = [
            row
            for n, values in values_by_series
            for row in make_series_rows(start, values, series=n)
        ]
        catalog_df = parse_valid_catalog(
            make_df(spark, CATALOG_FILE_SCHEMA, catalog_rows)
        )
        return maintenance.export_series_folders(
            make_store_df(spark, rows), catalog_df, str(tmp_path)
        )

    export([(1, "F", "2020-01", "2022-12")], (1, [1, 2]), (2, [3]), (3, [4]))
    (tmp_path / "0/1/notes_2023.txt").write_text("not\nthe\nexporter's\n")
    lines_df = export([], (1, [None, 5]), (2, [None]))

    assert collect_sorted_rows(lines_df, "series_id", "file_label", "line_no") == [
        (1, "2024", 1),
        (1, "2024", 2),
    ]
    text_by_path = {
        str(path.relative_to(tmp_path)): path.read_text()
        for path in tmp_path.rglob("*.txt")
    }
    assert {name: text.count("\n") for name, text in text_by_path.items()} == {
        "0/1/datatype_intervals.txt": 1,
        "0/1/notes_2023.txt": 3,
        "0/1/series_2023.txt": 1,
        "0/1/series_2024.txt": 2,
        "0/2/series_2023.txt": 1,
        "0/3/series_2023.txt": 2,
    }


def test_prune_archive_can_be_rerun_in_place(spark, tmp_path):
    path = str(tmp_path / "pruned")
    fetches = [page(n, month("2024-01"), n) for n in range(3)]
    for n_fetches in (2, 3):
        maintenance.prune_archive(month_pages(spark, *fetches[:n_fetches]), path)
    retention_df = maintenance.prune_archive(spark.read.parquet(path), path)
    assert collect_sorted_rows(retention_df, "fetch_id", "reason", "kept") == [
        (2, "latest", True)
    ]


def test_listing_one_month_of_pages_uses_multiple_tasks(
    slicing_session, tmp_path, monkeypatch
):
    root = tmp_path / "landing"
    task_marker_dir = tmp_path / "seen"
    original_list_folders = documents.list_folders

    def list_folders_spy(batches, **options):
        for batch in original_list_folders(batches, **options):
            if any(path.endswith(".html") for path in batch["path"].to_pylist()):
                (task_marker_dir / str(TaskContext.get().taskAttemptId())).mkdir(
                    parents=True, exist_ok=True
                )
            yield batch

    monkeypatch.setattr(documents, "list_folders", list_folders_spy)
    fetches = [page(n, month("2024-03"), "made-up body") for n in range(60)]
    landing.land_pages(month_pages(slicing_session, *fetches), str(root))
    assert landing.read_landed_pages(slicing_session, str(root)).count() == 60
    assert len(list(task_marker_dir.iterdir())) > 5


def test_list_documents_is_recursive_and_skips_hidden_paths(spark, tmp_path):
    visible_paths = ["a.txt", "a/b.txt", "a/b/c.txt", "a/b/c/d/e/f.txt"]
    for name in [
        *visible_paths,
        ".draft.txt",
        "a/.hidden/x.txt",
        "a/b/c/.hidden/x.txt",
        "a/other.csv",
    ]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    assert collect_sorted_rows(
        documents.list_documents(spark, str(tmp_path), ".txt")
    ) == [(x,) for x in visible_paths]


def test_landed_pages_round_trip_unchanged(spark, tmp_path):
    bodies = ["\ufeffé台😀\r\n\r\n", "no line end", "\x00\n"]
    timestamps = ["2024-03-10 02:30", "2024-03-10 02:30", "1969-01-01 00:00:00.000001"]
    rows = [
        page(-n, month("2024-03"), bodies[n], fetched=timestamps[n], series=-4)
        for n in range(3)
    ]
    empty_body_rows = [page(7, month("2024-03"), ""), page(8, month("2024-03"), None)]
    root = str(tmp_path / "land ing%20é")
    landing.land_pages(month_pages(spark, *rows, *rows, *empty_body_rows), root)

    landed_df = landing.read_landed_pages(spark, root)
    assert not landed_df.inputFiles()
    assert collect_sorted_rows(landed_df.drop("url")) == collect_sorted_rows(
        month_pages(spark, *rows).drop("url")
    )


def test_write_documents_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="leads out of"):
        write_documents(
            spark.range(1), str(tmp_path / "root"), F.lit("../x"), F.lit("text")
        )
    assert not (tmp_path / "x").exists()
