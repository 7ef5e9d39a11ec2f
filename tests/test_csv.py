"""The catalogue CSV keeps awkward text, nulls and empty strings apart through a round trip."""

from __future__ import annotations

from tallyhouse import schemas
from tallyhouse.sources.csv import read_csv, write_csv
from tests.conftest import assert_same_bag

# Made-up catalogue rows with the characters that break naive CSV handling.
ROWS = [
    (1, 'Desk, "large"', "Furniture", "Desks", 0),
    (2, "O'Neil chair", None, "Chairs", 1),
    (3, "  padded  ", "", "Chairs", 0),
    (4, "Café crème à la étagère", "FURNITURE", None, None),
    (5, "null", "two\nlines", "back\\slash", 0),
    (6, '"', ",", "'", 1),
]


def test_round_trip_is_exact(spark, tmp_path):
    df = spark.createDataFrame(ROWS, schemas.CATALOGUE)
    path = str(tmp_path / "catalogue.csv")
    write_csv(df, path)
    back = read_csv(spark, path, schemas.CATALOGUE)
    assert_same_bag(back.collect(), ROWS)


def test_header_is_written(spark, tmp_path):
    path = str(tmp_path / "c.csv")
    write_csv(spark.createDataFrame(ROWS[:1], schemas.CATALOGUE).coalesce(1), path)
    text = spark.read.text(path).collect()
    assert text[0].value == "row_key,product_name,category,sub_category,downloaded"
