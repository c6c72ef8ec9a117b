"""Tests for raw sources, stored tables and scratch storage. The CSV data is synthetic."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from gridhouse.cleaning.jobs import CleanFolder, clean_raw_folder, export_clean_csv
from gridhouse.cleaning.rules import get_cleaner
from gridhouse.operators.frames import create_small_dataframe
from gridhouse.runtime.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    workspace,
)
from gridhouse.sources.csv import MalformedCsvError, write_csv
from gridhouse.sources.raw import RawArchive
from gridhouse.sources.tables import StoredTable, TableNotReadyError
from tests.comparing import assert_same_rows

DRIVERS_CSV = (
    "\ufeffdriverId, Forename ,(SURNAME)\r\n"
    '7, Ana ,"O\'Neil, ""Jo"""\r\n'
    "3,\\N,back\\slash\r\n"
    "7,Later,Line\r\n"
    '4.0,"two\nlines",null\r\n'
)


@pytest.fixture
def csv_dir(tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "Drivers.CSV").write_bytes(DRIVERS_CSV.encode())
    (raw_dir / "driver_standings.csv").write_text(
        "raceId,grid,A.b (x)\n1, 2 , NaN\n1, 2 , NaN\n"
    )
    (raw_dir / "notes.txt").write_text("not a dataset")
    return str(raw_dir)


def test_cleans_csv_folder_by_dataset_name_in_file_order(spark, csv_dir, tmp_path):
    output = CleanFolder(spark, str(tmp_path / "clean"))
    for _ in range(2):
        assert_same_rows(
            clean_raw_folder(
                spark, csv_dir, output.folder, multiline_csv=True
            ).collect(),
            [
                ("driver_standings", 2, 2, "raceid,grid,a.b_x", 2),
                ("drivers", 4, 3, "driverid,forename,surname", 2),
            ],
        )
    assert_same_rows(
        output.read("drivers").drop("full_name").collect(),
        [
            (7, "Ana", 'O\'Neil, "Jo"', 1),
            (3, None, "back\\slash", 2),
            (None, "two\nlines", "null", 4),
        ],
    )
    export_clean_csv(spark, output.folder, str(tmp_path / "out"))
    exported_df = RawArchive(spark, str(tmp_path / "out")).read(
        "driver_standings_clean"
    )
    assert_same_rows(exported_df.collect(), [(1, "2", None)] * 2)


@pytest.mark.parametrize(
    "breaks", [[], ["\tb\r", "c\r\nd", "\n"]], ids=["lines", "multiline"]
)
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, breaks):
    texts = [
        " a ",
        *breaks,
        "  ",
        '"',
        '""',
        ' "e", ',
        ",",
        "f\\",
        '\\"',
        "#g",
        "$1",
        "😀",
    ]
    rows = [(text, row_id) for row_id, text in enumerate([*texts, None])]
    write_csv(
        create_small_dataframe(spark, rows, "note string, id bigint"),
        f"{tmp_path}/notes.csv",
    )
    archive = RawArchive(spark, str(tmp_path), multiline_csv=bool(breaks))
    assert_same_rows(archive.read("notes").collect(), rows)


def test_discovers_all_datasets_unless_filtered_by_prefix(spark, csv_dir):
    Path(csv_dir, "raw_notes.csv").write_text("note\na\n")
    assert set(RawArchive(spark, csv_dir).paths) == {
        "drivers",
        "driver_standings",
        "notes",
    }
    assert set(RawArchive(spark, csv_dir, prefix="raw_").paths) == {"notes"}


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("damaged", ['1951,"open', "1951,a,b,c"])
def test_malformed_record_raises_even_on_count(spark, tmp_path, damaged, multiline):
    (tmp_path / "seasons.csv").write_text(f"year,url\n1950,a\n{damaged}\n1952,c\n")
    with pytest.raises(Exception, match="seasons.csv"):
        RawArchive(spark, str(tmp_path), multiline_csv=multiline).read(
            "seasons"
        ).count()


def test_quoted_newline_raises_by_default_without_writing_output(
    spark, csv_dir, tmp_path
):
    with pytest.raises(MalformedCsvError, match="open_quote in .*Drivers.CSV"):
        clean_raw_folder(spark, csv_dir, str(tmp_path / "clean"))
    assert not (tmp_path / "clean").exists()


def test_quarantines_malformed_lines_and_keeps_valid_rows(spark, csv_dir):
    Path(csv_dir, "Drivers.CSV").write_bytes(
        f"{DRIVERS_CSV}8,a,b,c\r\n9,Short\r\n".encode()
    )
    output = CleanFolder.at(spark, None)
    report_df = clean_raw_folder(spark, csv_dir, output.folder, quarantine=True)
    assert report_df.filter("dataset = 'drivers'").first()[1:3] == (7, 3)
    valid_rows = output.read("drivers").select("driverid", "surname").collect()
    assert dict(valid_rows) == {7: 'O\'Neil, "Jo"', 3: "back\\slash", 9: None}
    quarantined_df = (
        output.quarantine("drivers").read().filter("endswith(file, 'Drivers.CSV')")
    )
    assert dict(quarantined_df.select("line", "fault").collect()) == {
        '4.0,"two': "open_quote",
        'lines",null': "open_quote",
        "8,a,b,c": "surplus_fields",
    }


def test_line_numbers_follow_file_order_across_partitions(spark, tmp_path, settings):
    (tmp_path / "circuits.csv").write_text(
        "circuitId\n" + "".join(f"{n}\n" for n in range(1, 900))
    )
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    archive = RawArchive(spark, str(tmp_path))
    assert archive.csv["circuits"].rows().rdd.getNumPartitions() > 5
    assert_same_rows(
        archive.read("circuits").collect(), [(n, n) for n in range(1, 900)]
    )


def test_missing_or_ambiguous_dataset_raises(spark, csv_dir):
    with pytest.raises(FileNotFoundError, match="results"):
        RawArchive(spark, csv_dir).read("results")
    Path(csv_dir, "drivers.parquet").mkdir()
    with pytest.raises(ValueError, match="twice"):
        RawArchive(spark, csv_dir).read("drivers")


def test_fingerprint_depends_only_on_requested_datasets(spark, csv_dir):
    def overwrite_and_fingerprint(filename: str) -> str:
        Path(csv_dir, filename).write_text("id\n1\n")
        return RawArchive(spark, csv_dir).fingerprint(["drivers"])

    baseline = overwrite_and_fingerprint("notes.txt")
    assert (
        baseline
        == overwrite_and_fingerprint("driver_standings.csv")
        != overwrite_and_fingerprint("Drivers.CSV")
    )


def test_cleaning_is_idempotent(spark, odd_dir):
    cleaner = get_cleaner("sprint_results")
    cleaned_df = cleaner.clean(RawArchive(spark, odd_dir).read("sprint_results"))
    assert_same_rows(cleaner.clean(cleaned_df).collect(), cleaned_df.collect())


def make_seasons_df(spark, *rows):
    return create_small_dataframe(spark, rows, "year int, id int")


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "table"))
    stored_table.replace(
        make_seasons_df(spark, (2001, 1), (2002, 2), (2003, 3)), partition_by="year"
    )
    return stored_table


def test_table_is_not_ready_after_failed_write(spark, table):
    with pytest.raises(Exception, match="broken"):
        table.replace(spark.range(3).selectExpr("int(raise_error('broken')) AS id"))
    assert not table.exists()
    with pytest.raises(TableNotReadyError):
        table.read()


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, table, settings
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.replace(make_seasons_df(spark, (2001, 9)), partition_by="year")
    assert_same_rows(table.read().collect(), [(2001, 9)])


def test_append_ignores_temporary_files_from_killed_job(spark, table):
    stale_task_dir = (
        f"{table.path}/_temporary/0/task_202001010000_0001_m_000000/year=2001"
    )
    make_seasons_df(spark, (2001, 4)).drop("year").write.parquet(stale_task_dir)
    table.append(make_seasons_df(spark, (2001, 4)))
    assert table.read().filter("id = 4").count() == 1


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(table):
    untouched_files = set(Path(table.path, "year=2003").iterdir())
    replacement_df = table.read().filter("year < 2003").selectExpr("2002 AS year", "id")
    table.replace_partitions(replacement_df, [2001, 2002])
    assert_same_rows(table.read().collect(), [(2002, 1), (2002, 2), (2003, 3)])
    assert set(Path(table.path, "year=2003").iterdir()) == untouched_files
    assert not list(Path(table.path).glob("_staged*"))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        urlparse(checkpoint_dir).path in uri for uri in materialized_df.inputFiles()
    )


def test_workspace_deletes_files_on_exit(spark):
    with workspace(spark) as store:
        path = Path(urlparse(store(spark.range(3)).inputFiles()[0]).path)
        assert path.exists()
    assert not path.exists()


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert path.exists()
    assert not path.exists() and outer_df.count() == materialize(spark.range(3)).count()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "rows")
