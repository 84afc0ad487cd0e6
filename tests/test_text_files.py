"""Tests for reading delimited text files from a path."""

import pytest

from hearthmart.errors import SchemaError
from hearthmart.operators.selection import first_per_key
from hearthmart.runtime.settings import session_settings
from hearthmart.sources.layouts import Layout
from hearthmart.sources.text import read_text
from tests.comparison import rows_of
from tests.tables import make_gzip

TWO_COLUMN_SCHEMA = {"name": "string", "size": "int"}


def test_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.tsv.gz").write_bytes(
        make_gzip('Size\tremark\tName\n007\tx\t"a\t""b""\nc"\nN/A\ty\tNULL\n')
    )
    layout = Layout(
        TWO_COLUMN_SCHEMA | {"kind": "string"},
        container="gzip",
        separator="\t",
        optional=("kind",),
    )
    df = read_text(spark, str(tmp_path), layout, multi_line=True)
    assert rows_of(df) == [(None, None, None), ('a\t"b"\nc', 7, None)]


def test_headerless_columns_are_resolved_by_position(spark, tmp_path):
    (tmp_path / "a.txt").write_text("a|1\nb\n")
    layout = Layout(TWO_COLUMN_SCHEMA, separator="|", header=False)
    assert rows_of(read_text(spark, str(tmp_path), layout)) == [("a", 1), ("b", None)]


def test_missing_column_raises_schema_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name\na\n")
    with pytest.raises(SchemaError, match="size"):
        read_text(spark, str(tmp_path), Layout(TWO_COLUMN_SCHEMA))


@pytest.mark.parametrize("split_bytes", ["300", "1000000"])
def test_preserves_row_order_and_drops_footers_for_any_split_size(
    spark, tmp_path, split_bytes
):
    for name, sizes in {"a.csv": range(100), "b.csv": range(100, 500)}.items():
        (tmp_path / name).write_text(
            "name,size\n"
            + "".join(f"k{size % 2},{-size}\n" for size in sizes)
            + "Total\n"
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = read_text(
            spark, str(tmp_path), Layout(TWO_COLUMN_SCHEMA, footer=True), ordered=True
        )
    assert [-row.size for row in df.orderBy("pos").collect()] == list(range(500))
    assert rows_of(first_per_key(df, ["name"], ["pos"]), "name", "size") == [
        ("k0", 0),
        ("k1", -1),
    ]
