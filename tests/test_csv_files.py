import bz2
import gzip
import os
from itertools import groupby

import pandas as pd
import pytest

from cardsift.catalog import get_equivalent_sql
from cardsift.plans.cleaning.imputers import categorical_predictors
from cardsift.plans.intake.csv_exports import (
    audit_csv_files,
    convert_csv_exports,
    ingest_csv_files,
)
from cardsift.schema import FIELDS
from cardsift.sources.csv_files import REJECTION_REASONS, UnreadableFilesError
from tests.builders import make_edge_case_csv_lines, make_csv_line
from tests.comparison import assert_matches_sql, read_input, run_sql
from tests.scenarios import setting, interrupt_before_publish


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    """Write the edge-case CSV lines to files and return their directory."""
    directory = tmp_path_factory.mktemp("csv")
    for file_name, lines in groupby(
        make_edge_case_csv_lines(), key=lambda line: line["file_name"]
    ):
        (directory / file_name).write_text(
            "".join(f"{line['line_text']}\n" for line in lines), encoding="utf-8"
        )
    (directory / "notes.txt").write_text("not an export")
    return directory


def test_csv_audit_matches_sql(spark, csv_dir, awkward_dir):
    assert_matches_sql(
        audit_csv_files(spark, str(csv_dir)),
        get_equivalent_sql(audit_csv_files),
        awkward_dir,
    )


def test_resumed_run_ingests_or_quarantines_each_line_exactly_once(
    spark, csv_dir, awkward_dir, tmp_path
):
    with interrupt_before_publish("/transactions"):
        ingest_csv_files(spark, str(csv_dir), str(tmp_path))
    ingested_df = ingest_csv_files(spark, str(csv_dir), str(tmp_path))
    assert_matches_sql(ingested_df, get_equivalent_sql(ingest_csv_files), awkward_dir)

    quarantine_pdf = pd.read_parquet(tmp_path / "quarantine")
    audit_pdf = run_sql(get_equivalent_sql(audit_csv_files), awkward_dir).to_pandas()
    assert quarantine_pdf.reason.value_counts().to_dict() == {
        reason: audit_pdf[f"n_{reason}"].sum() for reason in REJECTION_REASONS
    }
    for line in quarantine_pdf.itertuples():
        assert (csv_dir / line.file_name).read_text(encoding="utf-8").split("\n")[
            line.line_no - 1
        ] == line.line_text


def test_conversion_preserves_line_order_across_input_partitions(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    keys = [f"key{i}" for i in range(400)]
    lines = [
        ",".join(FIELDS),
        *(make_csv_line(txkey=key, etymd="5.0") for key in keys),
        make_csv_line(label=-1),
    ]
    (input_dir / "training.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    (input_dir / "public.csv").write_text(make_csv_line(labelled=False))
    (input_dir / "field_dictionary.csv").write_text(
        '訓練資料欄位名稱,資料格式,note\nmcc,類別型,"two\nlines"\nconam,數值型,\n',
        encoding="utf-8-sig",
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "9000"):
        assert dict(
            convert_csv_exports(spark, str(input_dir), output_dir).collect()
        ) == {"train": 400, "public": 2}

    labelled_pdf = read_input(output_dir, "txn_labelled").sort_values("row_ord")
    assert (list(labelled_pdf.txkey), set(labelled_pdf.etymd)) == (keys, {5})
    assert {
        row.column_name for row in categorical_predictors(spark, output_dir).collect()
    } == {"mcc"}


def test_reads_uppercase_extensions_and_compressed_files(spark, tmp_path):
    compressors = {
        "training_1.CSV": bytes,
        "training_2.csv.gz": gzip.compress,
        "training_[3].Csv.bz2": bz2.compress,
    }
    for file_name, compress in compressors.items():
        (tmp_path / file_name).write_bytes(
            compress(f"{make_csv_line()}\n{make_csv_line()}".encode())
        )
    audit_rows = audit_csv_files(spark, str(tmp_path)).collect()
    assert {row.file_name: row.n_good for row in audit_rows} == dict.fromkeys(
        compressors, 2
    )


@pytest.mark.parametrize(
    "name", ["training.csv.zip", "training.CSV.GZ", "_training.csv", "may/training.csv"]
)
def test_unreadable_file_raises_error_with_file_name(spark, tmp_path, name):
    (tmp_path / "may").mkdir()
    for file_name in (name, "training_1.csv"):
        (tmp_path / file_name).write_text(make_csv_line())
    with pytest.raises(UnreadableFilesError, match=f"/{name}$"):
        ingest_csv_files(spark, str(tmp_path))


def test_ingest_with_output_inside_input_dir_resumes_but_rejects_same_size_edit(
    spark, tmp_path
):
    input_file = tmp_path / "training.csv"
    output_dir = str(tmp_path / "out")
    input_file.write_text(make_csv_line(conam=100.0))
    with interrupt_before_publish("/transactions"):
        ingest_csv_files(spark, str(tmp_path), output_dir)
    assert [
        row.conam
        for row in ingest_csv_files(spark, str(tmp_path), output_dir).collect()
    ] == [100]

    dir_mtime_ns = tmp_path.stat().st_mtime_ns
    input_file.write_text(make_csv_line(conam=900.0))
    os.utime(tmp_path, ns=(dir_mtime_ns, dir_mtime_ns))
    with pytest.raises(FileExistsError):
        ingest_csv_files(spark, str(tmp_path), output_dir)
