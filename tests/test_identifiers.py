"""Tests that extra columns keep their names and values from source to snapshot."""

from hearthmart.operators.columns import nan_to_null
from hearthmart.sinks.run import Run
from hearthmart.sources.tables import read_table


def test_extra_column_names_support_special_characters(spark, tmp_path):
    schema_exprs = (
        f"1 AS {name}"
        for name in ("pos", "geoid_tract_20", "geoid_tract_10", "land_area")
    )
    source_df = spark.range(1).selectExpr(
        *schema_exprs, "2D AS `a``b.c`", "double('nan') AS `d```"
    )
    source_df.write.parquet(str(tmp_path / "tract_map.parquet"))
    run = Run(spark)
    run.save("tracts", nan_to_null(read_table(spark, str(tmp_path), "tract_map")))
    (row,) = run.read("tracts").collect()
    assert (row["a`b.c"], row["d`"]) == (2.0, None)
