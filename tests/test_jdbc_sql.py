"""Statements of the JDBC writer, built from the table specs."""

from starkeep import spec
from starkeep.sinks.jdbc import create_table_sql, merge_sql


def test_create_table_carries_widths_and_keys():
    ddl = create_table_sql(spec.DIM_SUPPLIER)
    assert "supplier_address VARCHAR(300)" in ddl
    assert "supplier_name VARCHAR(200) NOT NULL" in ddl
    assert "PRIMARY KEY (supplier_name, supplier_city)" in ddl
    product = create_table_sql(spec.DIM_PRODUCT)
    assert "description TEXT" in product and "rating NUMERIC(3,1)" in product


def test_merge_replaces_whole_rows_by_key():
    sql = merge_sql(spec.DIM_STORE, "dim_store_staging")
    assert "ON t.store_name = s.store_name AND t.store_city = s.store_city" in sql
    assert "store_email = s.store_email" in sql
    assert "WHEN NOT MATCHED THEN INSERT" in sql
    assert "store_name = s.store_name," not in sql.split("UPDATE SET")[1].split("WHEN NOT")[0]
