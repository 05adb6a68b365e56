"""The sales history from whichever tables hold it, under common column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.features import prepared_sales
from tillwise.sources.warehouse import Warehouse

#: Pairs of sales and store tables that may hold the history; the first with rows is taken.
SOURCES = (("core_sales", "core_stores"), ("ops_sales", "ops_stores"), ("staged_sales", "staged_stores"))
#: Column types by common name. Flags may come as numbers, where 1 is true.
SALES_TYPES = {"store_id": "bigint", "sales_date": "date", "sales": "bigint", "customers": "bigint", "is_open": "boolean", "promo": "boolean",
               "state_holiday": "string", "school_holiday": "boolean"}
STORE_TYPES = {"store_id": "bigint", "store_type": "string", "assortment": "string", "competition_distance": "int", "promo2": "boolean"}
#: Further names of columns, as delivered files have them.
OTHER_NAMES = {"store_id": "store", "sales_date": "date", "is_open": "open"}


class NoHistory(LookupError):
    """None of the sources has rows."""


def with_common_names(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """``df`` under the names and types of ``types``; case and underscores of its own names do not matter."""
    plain = lambda name: name.replace("_", "").lower()
    own = {plain(c): c for c in df.columns}

    def column(name: str) -> Column:
        found = own.get(plain(name), own.get(OTHER_NAMES.get(name)))
        if found is None:
            raise LookupError(f"no column for {name!r} among {df.columns}")
        return F.col(f"`{found}`").cast(types[name]).alias(name)

    return df.select(*map(column, types))


def sales_history(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Prepared sales and the stores of the first source that has both; raises :class:`NoHistory` if none does."""
    for sales, stores in SOURCES:
        if wh.exists(sales) and wh.exists(stores):
            known = with_common_names(wh.read(stores), STORE_TYPES).withColumns(
                {"store_type": F.upper("store_type"), "assortment": F.lower("assortment")})
            history = prepared_sales(with_common_names(wh.read(sales), SALES_TYPES).fillna("0", ["state_holiday"]), known)
            if not history.isEmpty():
                return history, known
    raise NoHistory("no sales history in " + ", ".join(sales for sales, _ in SOURCES))
