"""Layout for flat order lines, showing that the normalization logic is independent of the visits schema."""

from __future__ import annotations

from datetime import datetime

from snowloom.plans.layout import (
    Fact,
    GeneratedDimension,
    Layout,
    NaturalDimension,
    StatusRule,
)

CUSTOMER = NaturalDimension(
    "DimCustomer",
    "c_custkey",
    ("c_name", "c_nationkey", "c_mktsegment"),
    status=StatusRule(
        "customer_status", time="o_orderdate", cutoff=datetime(2000, 12, 31)
    ),
)
PRODUCT = GeneratedDimension(
    "DimProduct", "product_id", ("p_type", "p_size", "p_brand")
)
LINE_STATE = GeneratedDimension(
    "DimLineState", "line_state_id", ("l_returnflag", "l_linestatus")
)
ORDER = Fact("FactOrder", "o_orderkey", ("c_custkey", "product_id", "line_state_id"))

ORDER_LINES = Layout(dimensions=(CUSTOMER, PRODUCT, LINE_STATE), fact=ORDER)
