"""Load specs for the accounting app's ten reports: file names, sheet layouts, keys and load modes.

Columns are listed in export order, starting at column A.
"""

from __future__ import annotations

from tallyhouse.functions.values import CellType
from tallyhouse.spec import CONFLICT, TRUNCATE, LoadSpec

TEXT = CellType.TEXT
INTEGER = CellType.INTEGER
DECIMAL = CellType.DECIMAL
TIMESTAMP = CellType.TIMESTAMP

DIM_MEASUREMENT_UNIT = LoadSpec(
    report="dim_measurement_unit",
    file_name="Danh_sach_don_vi_tinh.xlsx",
    header_rows=3,
    footer_rows=1,
    mode=CONFLICT,
    keys=("measurement_unit",),
    stamped=True,
    columns={
        "index": INTEGER,
        "measurement_unit": TEXT,
        "description": TEXT,
        "status": TEXT,
    },
)

DIM_STORAGE = LoadSpec(
    report="dim_storage",
    file_name="Danh_sach_kho.xlsx",
    header_rows=3,
    keys=("index",),
    profiled=True,
    columns={
        "index": INTEGER,
        "storage_code": TEXT,
        "storage_name": TEXT,
        "storage_address": TEXT,
        "status": TEXT,
    },
)

DIM_STORAGE_GROUP = LoadSpec(
    report="dim_storage_group",
    file_name="storage_group.xlsx",
    header_rows=1,
    keys=("storage_name",),
    profiled=True,
    columns={
        "storage_name": TEXT,
        "storage_group_name": TEXT,
    },
)

DIM_STORAGE_GROUP_CATEGORY = LoadSpec(
    report="dim_storage_group_category",
    file_name="storage_group_category.xlsx",
    header_rows=1,
    keys=("storage_group_name",),
    profiled=True,
    columns={
        "storage_group_name": TEXT,
        "storage_group_category": TEXT,
    },
)

DIM_SUPPLIER = LoadSpec(
    report="dim_supplier",
    file_name="Danh_sach_nha_cung_cap.xlsx",
    header_rows=3,
    footer_rows=1,
    keys=("index",),
    stamped=True,
    profiled=True,
    columns={
        "index": INTEGER,
        "supplier_code": TEXT,
        "supplier_name": TEXT,
        "supplier_address": TEXT,
        "accounts_payable": DECIMAL,
        "tax_identification_number": TEXT,
        "invoice_risk": TEXT,
        "reference_document": TEXT,
        "phone_number": TEXT,
        "is_internal_entity": TEXT,
        "organization_type": TEXT,
    },
)

DIM_CUSTOMER = LoadSpec(
    report="dim_customer",
    file_name="Danh_sach_khach_hang.xlsx",
    header_rows=3,
    footer_rows=1,
    keys=("customer_code",),
    stamped=True,
    columns={
        "index": INTEGER,
        "customer_code": TEXT,
        "customer_name": TEXT,
        "customer_address": TEXT,
        "accounts_receivable": DECIMAL,
        "tax_identification_number": TEXT,
        "phone_number": TEXT,
        "cellphone_number": TEXT,
        "is_internal_entity": TEXT,
    },
)

DIM_PRODUCT = LoadSpec(
    report="dim_product",
    file_name="Danh_sach_hang_hoa_dich_vu.xlsx",
    header_rows=4,
    footer_rows=1,
    keys=("index",),
    stamped=True,
    profiled=True,
    columns={
        "index": INTEGER,
        "product_code": TEXT,
        "product_name": TEXT,
        "has_tax_deduction": TEXT,
        "product_group": TEXT,
        "chemical_material_group": TEXT,
        "measurement_unit": TEXT,
        "inventory_quantity": DECIMAL,
        "inventory_value": DECIMAL,
        "warranty_period": TEXT,
        "inventory_quantity_threshold": DECIMAL,
        "source": TEXT,
        "description": TEXT,
        "purchase_note": TEXT,
        "selling_note": TEXT,
        "signature_output": TEXT,
        "default_storage_code": TEXT,
        "default_storage_name": TEXT,
        "account_storage_code": TEXT,
        "account_revenue_code": TEXT,
        "account_discount_code": TEXT,
        "account_markdown_code": TEXT,
        "account_cashback_code": TEXT,
        "account_cost_code": TEXT,
        "purchase_discount_percentage": DECIMAL,
        "default_purchase_unit_price": DECIMAL,
        "latest_purchase_unit_price": DECIMAL,
        "selling_unit_price_1": DECIMAL,
        "selling_unit_price_2": DECIMAL,
        "selling_unit_price_3": DECIMAL,
        "default_selling_unit_price": DECIMAL,
        "is_after_tax": TEXT,
        "vat_percentage": TEXT,
        "other_tax_percentage": DECIMAL,
        "import_tax_percentage": DECIMAL,
        "export_tax_percentage": DECIMAL,
        "good_services_subject_to_excise_tax_group": TEXT,
        "extended_field_1": TEXT,
        "extended_field_2": TEXT,
        "extended_field_3": TEXT,
        "extended_field_4": TEXT,
        "extended_field_5": TEXT,
        "status": TEXT,
        "from_quantity": DECIMAL,
        "to_quantity": DECIMAL,
        "selling_discount_percentage": DECIMAL,
        "discount_value": DECIMAL,
        "conversion_unit": TEXT,
        "conversion_percentage": DECIMAL,
        "calculation_method": TEXT,
        "conversion_description": TEXT,
        "conversion_unit_price_1": DECIMAL,
        "conversion_unit_price_2": DECIMAL,
        "conversion_unit_price_3": DECIMAL,
        "default_conversion_unit_price": DECIMAL,
        "material_code": TEXT,
        "material_name": TEXT,
        "material_measurement_unit": TEXT,
        "material_quantity": DECIMAL,
        "cost_category": TEXT,
        "specification_name": TEXT,
        "allow_duplicate": TEXT,
    },
)

STOCK_IN = LoadSpec(
    report="stock_in",
    file_name="stock_in.xlsx",
    header_rows=5,
    footer_rows=1,
    keys=("order_id", "supplier_code", "good_code"),
    stamped=True,
    preprocess="stock_in",
    columns={
        "bank_code": TEXT,
        "order_id": TEXT,
        "supplier_code": TEXT,
        "good_code": TEXT,
        "ordered_quantity": DECIMAL,
        "delivered_quantity": DECIMAL,
        "remaining_quantity": DECIMAL,
        "unit_price": DECIMAL,
        "purchase_value": DECIMAL,
        "order_date": TIMESTAMP,
        "order_status": TEXT,
        "expected_deliver_date": TIMESTAMP,
        "note": TEXT,
        "registered_storage": TEXT,
        "payment_due_date": TIMESTAMP,
        "payment_check": TEXT,
        "sale_contract": TEXT,
        "storage_due_date": TIMESTAMP,
    },
)

STOCK_OUT = LoadSpec(
    report="stock_out",
    file_name="stock_out.xlsx",
    header_rows=5,
    footer_rows=1,
    mode=TRUNCATE,
    preprocess="stock_out",
    columns={
        "order_date": TIMESTAMP,
        "order_id": TEXT,
        "order_status": TEXT,
        "sale_staff_name": TEXT,
        "customer_code": TEXT,
        "customer_name": TEXT,
        "good_code": TEXT,
        "ordered_quantity": DECIMAL,
        "delivered_quantity": DECIMAL,
        "remaining_quantity": DECIMAL,
        "expected_revenue": DECIMAL,
        "other_conditions": TEXT,
        "deposit_amount": DECIMAL,
        "realized_revenue": DECIMAL,
        "unrealized_revenue": DECIMAL,
        "note": TEXT,
        "profitability": TEXT,
        "payment": TEXT,
    },
)

STOCK_REMAINING = LoadSpec(
    report="stock_remaining",
    file_name="stock_remaining.xlsx",
    header_rows=5,
    footer_rows=1,
    mode=TRUNCATE,
    columns={
        "storage_name": TEXT,
        "good_code": TEXT,
        "stock_in_quantity": DECIMAL,
        "stock_out_quantity": DECIMAL,
        "stock_remaining_quantity": DECIMAL,
    },
)

LOOKUPS = (
    DIM_MEASUREMENT_UNIT,
    DIM_STORAGE,
    DIM_STORAGE_GROUP,
    DIM_STORAGE_GROUP_CATEGORY,
)
DIMENSIONS = (*LOOKUPS, DIM_SUPPLIER, DIM_CUSTOMER, DIM_PRODUCT)
STOCK_REPORTS = (STOCK_IN, STOCK_OUT, STOCK_REMAINING)
REPORTS = (*DIMENSIONS, *STOCK_REPORTS)
KEYED_REPORTS = tuple(spec for spec in REPORTS if spec.keys)
