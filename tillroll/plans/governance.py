"""Row filters, column masks and the analysts' view of the facts.

Access is decided from an explicit list of the reader's groups, so the same
function serves any identity provider.  Filters are ordinary predicates applied
before any other operator, so they reach the scan like any other filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.contracts import CONTRACTS, business_columns

ALL_REGIONS_GROUP = "all_regions"
REGION_GROUP_PREFIX = "region_"
MEMBER_DATA_ADMINS = "crm_admins"
MASK = "***"


def region_group(region: Column) -> Column:
    """Group that may read a region: 'region_' + lower-case name, spaces as underscores."""
    return F.concat(F.lit(REGION_GROUP_PREFIX), F.regexp_replace(F.lower(region), " ", "_"))


def row_filter(df: DataFrame, groups: Sequence[str], region_col: str = "region") -> DataFrame:
    """Rows the reader may see: all with the all-regions group, else those of its regions."""
    groups = list(groups)
    if ALL_REGIONS_GROUP in groups:
        return df
    if not groups:
        return df.where(F.lit(False))
    return df.where(region_group(F.col(region_col)).isin(*groups))


def mask_columns(df: DataFrame, columns: Sequence[str], groups: Sequence[str],
                 admin_group: str = MEMBER_DATA_ADMINS) -> DataFrame:
    """Personal columns as text, shown only to administrators, else '***' (also for NULL)."""
    show = admin_group in groups

    def text(c: str) -> Column:
        dt = df.schema[c].dataType.simpleString()
        return F.date_format(c, "yyyy-MM-dd") if dt == "date" else F.col(c).cast("string")

    return df.select(*[(text(c) if show else F.lit(MASK)).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def business_view(df: DataFrame, table: str) -> DataFrame:
    """The table without security-only copies and pipeline audit columns."""
    return df.select(*[c for c in business_columns(CONTRACTS[table]) if c in df.columns])
