"""Fixed schemas and column names of the receipt data model.

Bronze receipts are JSON documents whose leaves are all strings; items sit in
the ``purchase`` array.  Silver is one typed row per item; gold adds a food
flag and category.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Item fields exactly as printed in the receipt JSON (accents and spaces kept).
ITEM_FIELDS = ["Código", "Descrição", "Qtde", "Un", "Vl Unit", "Vl Total"]

# Receipt-level fields, in document order.
RECEIPT_FIELDS = [
    "store",
    "cnpj",
    "store_state_code",
    "store_address",
    "purchase_date",
    "access_key",
]

# Silver column for each item field.
ITEM_TO_SILVER = {
    "Código": "CD_ITEM",
    "Descrição": "DS_ITEM",
    "Qtde": "QTDE",
    "Un": "UN",
    "Vl Unit": "VL_UNIT",
    "Vl Total": "VL_TOTAL",
}

SILVER_COLUMNS = [
    "CD_ITEM",
    "DS_ITEM",
    "QTDE",
    "UN",
    "VL_UNIT",
    "VL_TOTAL",
    "STORE",
    "PURCHASED_AT",
]

AMOUNT_COLUMNS = ["QTDE", "VL_UNIT", "VL_TOTAL"]

# English names for the silver columns, used by the gold layer.
SILVER_TO_ENGLISH = {
    "CD_ITEM": "CODE",
    "DS_ITEM": "DESCRIPTION",
    "QTDE": "QUANTITY",
    "UN": "UNIT",
    "VL_UNIT": "UNIT_PRICE",
    "VL_TOTAL": "TOTAL_PRICE",
    "STORE": "STORE",
    "PURCHASED_AT": "PURCHASED_AT",
}

# Day-first purchase time as printed on receipts.
PURCHASE_DATE_FORMAT = "dd/MM/yyyy HH:mm:ss"

NON_FOOD = "Non-food"


def item_schema() -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType(), True) for f in ITEM_FIELDS])


def receipt_schema() -> T.StructType:
    """Schema of one bronze receipt document; always passed, never inferred."""
    return T.StructType(
        [T.StructField(f, T.StringType(), True) for f in RECEIPT_FIELDS]
        + [T.StructField("purchase", T.ArrayType(item_schema(), True), True)]
    )


def silver_schema() -> T.StructType:
    types = {
        "QTDE": T.DoubleType(),
        "VL_UNIT": T.DoubleType(),
        "VL_TOTAL": T.DoubleType(),
        "PURCHASED_AT": T.TimestampType(),
    }
    return T.StructType(
        [T.StructField(c, types.get(c, T.StringType()), True) for c in SILVER_COLUMNS]
    )
