"""Tests for the corpus operators' CLI."""

import pytest

from tests.llm.corpora import documents
from wellwatch.llm import cli
from wellwatch.llm.pseudonyms import pseudonymise
from wellwatch.llm.token_shards import read_sequences

# The card number and the key are synthetic test data.
TEXT = "Paid with 4111 1111 1111 1111 today."
KEY = "no real secret"


@pytest.fixture
def run(spark, tmp_path):
    documents(spark, [(1, TEXT)]).write.parquet(f"{tmp_path}/documents.parquet")
    return lambda *args: cli.main(
        [*args, f"--input={tmp_path}", f"--output={tmp_path}/out"]
    )


def test_pseudonymise_requires_key_file_and_output_is_not_overwritten(
    spark, run, tmp_path
):
    (tmp_path / "key").write_text(f"{KEY}\n")
    (tmp_path / "blank").write_text("\n")
    for options in (
        [],
        [f"--key-file={tmp_path}/blank"],
        [f"--key-file={tmp_path}/missing"],
    ):
        with pytest.raises(SystemExit):
            run("pseudonymise", *options)

    run("pseudonymise", f"--key-file={tmp_path}/key")
    with pytest.raises(FileExistsError):
        run("write-shards")
    expected = pseudonymise(documents(spark, [(1, TEXT)]), KEY).first().text
    assert spark.read.parquet(f"{tmp_path}/out").first().text == expected != TEXT


def test_write_shards_produces_readable_sequences(run, tmp_path):
    run("write-shards")
    assert len(list(read_sequences(f"{tmp_path}/out"))) == 1


def test_convert_archives_writes_manifest(spark, run, tmp_path):
    version_block = (
        "1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    )
    header = (
        f"filedesc://one.arc 0.0.0.0 20010101000000 text/plain {len(version_block)}"
    )
    (tmp_path / "one.arc").write_text(f"{header}\n{version_block}\n")
    run("convert-archives")
    assert [
        row.warcinfo for row in spark.read.parquet(f"{tmp_path}/out/manifest").collect()
    ] == [1]
