"""Reshaping operators: explode receipt items, lift nested fields, rename.

All are narrow transformations (no shuffle).  The purchase time is parsed
once per receipt, before the explode, not once per item.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_day_first_timestamp, parse_decimal_comma
from tillroll.schemas import AMOUNT_COLUMNS, ITEM_TO_SILVER, SILVER_COLUMNS, SILVER_TO_ENGLISH


def explode_items(
    receipts: DataFrame,
    keep: Sequence[str | Column],
    array_col: str = "purchase",
    item_alias: str = "item",
    position_alias: str | None = None,
) -> DataFrame:
    """One row per array element, repeating the ``keep`` columns.

    Inner explode: NULL or empty arrays give no row.  With ``position_alias``
    the element's 1-based position is added as an int column.
    """
    if position_alias is None:
        return receipts.select(*keep, F.explode(array_col).alias(item_alias))
    exploded = receipts.select(
        *keep, F.posexplode(array_col).alias("_pos", item_alias)
    )
    return exploded.withColumn(position_alias, (F.col("_pos") + 1).cast("int")).drop("_pos")


def rename_by_mapping(
    df: DataFrame, mapping: Mapping[str, str], strict: bool = True
) -> DataFrame:
    """Rename columns through ``mapping``.

    Unknown source names raise unless ``strict=False``, in which case they are
    skipped (a silent miss hides typos in the map).
    """
    present = set(df.columns)
    missing = [k for k in mapping if k not in present]
    if missing and strict:
        raise KeyError(f"columns not found for renaming: {missing}")
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in present})


def to_english_names(silver: DataFrame) -> DataFrame:
    """Silver column names to the gold layer's English names."""
    return rename_by_mapping(silver, SILVER_TO_ENGLISH, strict=False)


def raw_items(receipts: DataFrame, keep: Sequence[str] = ("access_key",)) -> DataFrame:
    """One raw-text row per item with its 1-based ``item_no``.

    Columns: ``keep`` + ``item_no`` + the six item fields under their silver
    names, all as stored text.
    """
    exploded = explode_items(receipts, list(keep), position_alias="item_no")
    lifted = [F.col("item").getField(f).alias(a) for f, a in ITEM_TO_SILVER.items()]
    return exploded.select(*keep, "item_no", *lifted)


def typed_item_fields(item: str, thousands: str | None = None) -> dict[str, Column]:
    """The six fields of an item struct by silver name: amounts as numbers, the rest as printed."""
    fields = {name: F.col(item).getField(field) for field, name in ITEM_TO_SILVER.items()}
    return {name: parse_decimal_comma(v, thousands) if name in AMOUNT_COLUMNS else v for name, v in fields.items()}


def flatten_receipts(
    receipts: DataFrame, thousands: str | None = None, extra: Sequence[str] = ()
) -> DataFrame:
    """Bronze receipts to typed silver rows, one per purchase element.

    Amounts are parsed from decimal-comma text, the purchase time from
    day-first text (NULL when not exact).  Text columns are kept verbatim.
    ``extra`` receipt columns (such as ``file_path``) are carried in front.
    """
    typed = receipts.select(
        *extra,
        F.col("store").alias("STORE"),
        parse_day_first_timestamp("purchase_date").alias("PURCHASED_AT"),
        F.explode("purchase").alias("item"),
    )
    item_cols = {name: value.alias(name) for name, value in typed_item_fields("item", thousands).items()}
    rest = {"STORE": F.col("STORE"), "PURCHASED_AT": F.col("PURCHASED_AT")}
    return typed.select(
        *extra, *[item_cols.get(c, rest.get(c)) for c in SILVER_COLUMNS]
    )


def item_count(array_col: str = "purchase", via_field: str | None = "Código") -> Column:
    """Number of elements of the item list, 0 when it is NULL.

    Counted through one leaf field (``purchase.Código`` has one entry per
    item), so a Parquet scan reads that single nested column instead of every
    item field.
    """
    arr = F.col(array_col)
    if via_field is not None:
        arr = arr.getField(via_field)
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")
