"""CSV files whose quoted fields hold line breaks, read in blocks by several tasks."""

import csv
import random

import pytest

from larder.sources.csv_export import has_broken_fields, joined_records, read_csv_export


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def made_up_rows(seed: int, n: int = 400) -> list[list[str]]:
    """Rows of random pieces that the test makes up: breaks, commas, quotes and long fields over several blocks."""
    rng = random.Random(seed)
    pieces = ["a", "b c", ",", '"', '""', "\n", "\n\n", '",', ',"', "x" * 40, "é"]
    rows = [[str(i), "".join(rng.choices(pieces, k=rng.randrange(1, 9))), rng.choice(["u", "v,w", 'q"'])] for i in range(n)]
    rows[n // 2][1] = 'long "text",\n' * 300
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_records_over_many_blocks(spark, tmp_path, small_blocks, seed):
    rows = made_up_rows(seed)
    for part, share in enumerate((rows[:150], rows[150:])):
        with open(tmp_path / f"part{part}.csv", "w", newline="") as out:
            writer = csv.writer(out, lineterminator="\n")
            writer.writerows([["id", "text", "mark"], *share])
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    assert has_broken_fields(spark, str(tmp_path))
    found = read_csv_export(spark, str(tmp_path), null_tokens=[]).orderBy("id").collect()
    assert [[str(r.id), r.text, r.mark] for r in found] == rows


def test_stray_quotes_windows_breaks_and_long_rows(spark, tmp_path, small_blocks):
    path = tmp_path / "lines.csv"
    path.write_bytes(b'id,text\r\n1,5" pipe\r\n\r\n2,"two\r\nlines"\r\n3,"said ""no"""\r\n4\r\n')
    expected = [(1, '5" pipe'), (2, "two\r\nlines"), (3, 'said "no"'), (4, None)]
    assert [tuple(r) for r in read_csv_export(spark, str(path)).orderBy("id").collect()] == expected
    assert joined_records(spark, str(path)).count() == 4

    path.write_text('id,text\n1,5" pipe\n2,3" nail\n')
    assert not has_broken_fields(spark, str(path))

    path.write_text('id,text\n1,"two\nlines"\n3,4,,lost\n')
    with pytest.raises(ValueError, match="more fields"):
        read_csv_export(spark, str(path))
