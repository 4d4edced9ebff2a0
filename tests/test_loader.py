"""Loading: declared types, missing columns, NaN handling and key profiles."""

from __future__ import annotations

import pytest

from supplylens.sources.tables import MissingColumnError, conform, load_table, load_tables, table_profile


def test_missing_required_column_names_table_and_column(spark):
    df = spark.createDataFrame([(1, "x")], "product_id long, product_name string")
    with pytest.raises(MissingColumnError, match="products.*category"):
        conform(df, "products")


def test_extra_columns_are_ignored_and_optional_ones_filled(spark):
    df = spark.createDataFrame([(1, "a", "US", "extra")], "vendor_id long, vendor_name string, country string, x string")
    out = conform(df, "vendor_profiles")
    assert out.columns == ["vendor_id", "vendor_name", "country", "lead_time_days", "reliability_score"]
    assert out.collect()[0].lead_time_days is None


def test_nan_becomes_null_unless_kept(spark, odd):
    converted = load_table(spark, odd, "inventory")
    kept = load_table(spark, odd, "inventory", nan_to_null=False)
    assert converted.where("isnan(days_of_supply)").count() == 0
    nan_or_null = kept.where("isnan(days_of_supply) OR days_of_supply IS NULL").count()
    assert converted.where("days_of_supply IS NULL").count() == nan_or_null


def test_profile_counts_every_row(spark, odd):
    t = load_tables(spark, odd)
    prof = {r.table_name: r for r in table_profile(t).collect()}
    assert set(prof) == {"products", "vendor_profiles", "inventory", "purchase_orders", "customer_orders"}
    assert prof["purchase_orders"].row_count == t.purchase_orders.count()
    assert prof["products"].repeated_key_count == 0
