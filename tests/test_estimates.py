"""Check that approximate results stay within their error bounds and that layout suggestion finds the known schema."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from random import Random

import pytest

from snowloom.functions.duckdb_sql import VISIT_TIME, parse_amount_sql
from snowloom.plans.visits import ID_AND_CODE_COLUMNS, VISITS
from snowloom.profiling import jobs as profiling
from snowloom.profiling.dependencies import compute_agreement_rates
from snowloom.profiling.suggestion import suggest_layout
from snowloom.reports import jobs as reports
from snowloom.warehouse.duckdb_sql import TABLE_ROW_COUNTS
from tests.support import data_dir, create_df, rows_of, run_sql, write_tables


@pytest.fixture(params=["sample", "dirty", "empty"])
def folder(request, dirty_dir, tmp_path) -> str:
    return {
        "sample": data_dir("sf0.1"),
        "dirty": dirty_dir,
        "empty": write_tables(tmp_path),
    }[request.param]


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_table_sizes_are_estimated_within_five_percent(spark, folder):
    estimates = {
        table: estimate
        for table, _, estimate in rows_of(
            profiling.approx_dimension_sizes(spark, folder)
        )
    }
    assert estimates == {
        table: about(count)
        for table, count in rows_of(run_sql(TABLE_ROW_COUNTS, folder))
    }


def test_source_row_counts_are_exact(spark, tmp_path):
    rows = [{"clinic_name": "", "room_number": "1", "lab_order_id": ""}] * 3 + [
        {"clinic_name": "North"},
        {},
    ]
    sizes = rows_of(
        profiling.approx_dimension_sizes(
            spark, write_tables(tmp_path, legacy_visits=rows)
        )
    )
    assert set(sizes) >= {
        ("DimLocation", 3, 1),
        ("DimLabOrder", 3, 1),
        ("DimProvider", 0, 0),
        ("FactVisit", 5, 1),
    }


def test_heavy_keys_include_all_frequent_keys_and_exclude_rare_keys(spark, folder):
    exact_sql = f"""
        SELECT name, value, count(*), (SELECT count(*) FROM legacy_visits)
        FROM legacy_visits UNPIVOT (value FOR name IN ({", ".join(ID_AND_CODE_COLUMNS)})) GROUP BY name, value"""
    estimates = {
        (column, value): count
        for column, value, count in rows_of(profiling.approx_heavy_keys(spark, folder))
    }
    for column, value, count, total_rows in rows_of(run_sql(exact_sql, folder)):
        if (column, value) in estimates:
            assert (
                count >= 0.005 * total_rows
                and abs(estimates.pop((column, value)) - count) <= 0.005 * total_rows
            )
        else:
            assert count <= 0.01 * total_rows
    assert not estimates


def test_distinct_patients_are_not_double_counted_in_cube_subtotals(spark, folder):
    exact_sql = f"""
        SELECT clinic_name, visit_year, count(*), count(DISTINCT patient_id)
        FROM (SELECT *, year({VISIT_TIME}) AS visit_year FROM legacy_visits)
        WHERE clinic_name NOTNULL AND visit_year NOTNULL AND patient_id NOTNULL
        GROUP BY CUBE (clinic_name, visit_year)"""
    estimates = rows_of(reports.approx_patients_per_clinic(spark, folder).drop("grain"))
    assert estimates == [
        (*group, about(num_patients))
        for *group, num_patients in rows_of(run_sql(exact_sql, folder))
    ]


def test_approx_quantiles_are_actual_charges_within_rank_tolerance(spark, folder):
    exact_sql = f"""
        SELECT doctor_department, list(charge ORDER BY charge) FROM (
            SELECT doctor_department, max({parse_amount_sql("billing_total_charge")})::DOUBLE AS charge
            FROM legacy_visits WHERE billing_id NOTNULL GROUP BY doctor_department, billing_id)
        WHERE charge NOTNULL GROUP BY ALL"""
    charges_by_department = dict(rows_of(run_sql(exact_sql, folder)))
    for department, num_bills, *estimates in rows_of(
        reports.approx_charge_quantiles(spark, folder)
    ):
        charges = charges_by_department.pop(department)
        assert num_bills == len(charges)
        for quantile, charge in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(charges, charge) + 1, bisect_right(charges, charge) + 1
            )
            assert any(
                abs(rank - quantile * num_bills) <= 0.005 * num_bills + 1
                for rank in ranks
            )
    assert not charges_by_department


def test_agreement_rate_excludes_row_pairs_with_same_grain_key(any_size):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (1, "a", "y"),
        (2, "a", "x"),
        (3, "a", "x"),
        (4, "a", None),
    ]
    rows += [
        (5, "b", "x"),
        (6, "b", "x"),
        (7, "alone", "x"),
        (7, "alone", "y"),
        (8, None, "x"),
        (None, "b", "y"),
    ]
    rates_df = compute_agreement_rates(
        create_df(any_size, rows, "sale int, shop string, street string"),
        ["shop"],
        ["street"],
        "sale",
    )
    assert rows_of(rates_df) == [("shop", "street", 2, pytest.approx((3 / 5 + 1) / 2))]


def test_suggest_layout_recovers_snowflake_schema_despite_typos(spark):
    rng = Random(1)

    def make_sale(sale_id):
        shop = rng.randrange(200)
        product = rng.randrange(150)
        street = "mistyped" if rng.random() < 0.02 else f"street {shop}"
        return (
            sale_id,
            shop,
            street,
            shop % 40,
            f"town {shop % 40}",
            product,
            product % 9 or None,
            rng.randrange(5),
        )

    schema = "sale_id int, shop_id int, street string, town_id int, town string, product_code int, size int, units int"
    layout_df = suggest_layout(
        create_df(spark, map(make_sale, range(4000)), schema), grain="sale_id"
    )
    assert rows_of(
        layout_df.where("role <> 'key'").select("table_name", "column_name", "links_to")
    ) == [
        ("DimProduct", "size", None),
        ("DimShop", "street", None),
        ("DimShop", "town_id", "DimTown"),
        ("DimTown", "town", None),
        ("FactSale", "product_code", "DimProduct"),
        ("FactSale", "shop_id", "DimShop"),
        ("FactSale", "town_id", "DimTown"),
        ("FactSale", "units", None),
    ]


def test_suggested_visit_layout_has_declared_dimensions_and_separate_lab_test_dimension(
    spark,
):
    layout_rows = rows_of(profiling.suggest_snowflake_layout(spark, data_dir("sf0.01")))
    expected = {
        dimension.table: {dimension.key, *dimension.attributes}
        for dimension in VISITS.natural
    }
    expected["DimLabTest"] = {"lab_test_code", "lab_name", "lab_result_units"}
    expected["DimLabOrder"] -= {"lab_name", "lab_result_units"}
    for name, columns in expected.items():
        assert {column for table, column, *_ in layout_rows if table == name} >= columns
