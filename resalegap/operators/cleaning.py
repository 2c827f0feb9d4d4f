"""Cleaning and typing of catalogue workbook rows.

The four row filters run in a fixed order: a row needs a 30-day average, a
bucketed sales figure ('1,500+'), a category other than the excluded one and
a spec that does not start with the excluded prefix.  Prices and sales text
are then parsed into integers.  Everything is a projection or a filter, so a
scan of the raw rows and the cleaning run as one code-generated stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resalegap.functions.text import (
    is_bucketed_sales,
    parse_integer,
    parse_price,
    parse_sales,
    strip,
)

EXCLUDED_CATEGORY = "Underwear"
EXCLUDED_SPEC_PREFIX = "A/"
# The workbook file name carries the export date: 'Export item search resultsYYYYMMDD.xlsx'.
FILE_DATE = r"(\d{8})\.[^.]*$"


PRODUCT_FIELDS = ["style_id", "item_name", "brand", "primary_category", "spu_image"]


@dataclass(frozen=True)
class Rule:
    step: int
    name: str
    keep: Column


def cleaning_rules(category: str = EXCLUDED_CATEGORY,
                   spec_prefix: str = EXCLUDED_SPEC_PREFIX) -> list[Rule]:
    """The row filters in the order the loader applies them.

    Category and spec tests are case-sensitive and let nulls through.
    """
    return [
        Rule(1, "average", F.col("avg_30_day").isNotNull()),
        Rule(2, "sales", is_bucketed_sales("total_sales")),
        Rule(3, "category", ~F.col("primary_category").eqNullSafe(F.lit(category))),
        Rule(4, "spec", ~F.coalesce(strip("size_spec").startswith(spec_prefix), F.lit(False))),
    ]


def file_date(file_name: str | Column) -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_date(F.regexp_extract(c, FILE_DATE, 1), "yyyyMMdd")


def keep_rows(raw: DataFrame, rules: list[Rule]) -> DataFrame:
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.keep
    return raw.filter(cond)


def clean_export(raw: DataFrame, rules: list[Rule] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Filter raw workbook rows and type their measures; ``keep`` names further columns that pass unchanged.

    Text passes unchanged; repeated SKUs stay; ``load_date`` is the date in
    the file name.
    """
    kept = keep_rows(raw, cleaning_rules() if rules is None else rules)
    return kept.select(
        *keep,
        "file_name",
        "row_no",
        file_date("file_name").alias("load_date"),
        "spu_id",
        "style_id",
        "item_name",
        "brand",
        "primary_category",
        "spu_image",
        "sku_id",
        "size_spec",
        "sku_image",
        parse_integer("listing_status", "int").alias("listing_status"),
        parse_price("avg_30_day").alias("avg_30_day"),
        parse_price("cn_lowest").alias("cn_lowest"),
        parse_price("est_payout").alias("est_payout"),
        parse_sales("total_sales").alias("total_sales"),
    )


def cleaning_funnel(raw: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Rows reaching, passing and removed at each cumulative rule, per file.

    One aggregation with a conditional count per rule; the per-file partial
    counts are combined map-side, so a file holding most rows is no hotspot.
    """
    rules = cleaning_rules() if rules is None else rules
    passed = F.lit(True)
    aggs = [F.count(F.lit(1)).alias("n0")]
    for r in rules:
        passed = passed & r.keep
        aggs.append(F.count_if(passed).alias(f"n{r.step}"))
    counts = raw.groupBy("file_name").agg(*aggs)
    last = rules[-1].step
    steps = F.array(*[
        F.struct(
            F.lit(r.step).alias("step"),
            F.lit(r.name).alias("rule"),
            F.col(f"n{r.step - 1}").alias("rows_in"),
            F.col(f"n{r.step}").alias("rows_out"),
        )
        for r in rules
    ])
    return (
        counts.select("file_name", "n0", F.col(f"n{last}").alias("n_last"),
                      F.inline(steps))
        .select(
            "file_name",
            F.col("step").cast("int").alias("step"),
            "rule",
            F.col("rows_in").cast("bigint").alias("rows_in"),
            F.col("rows_out").cast("bigint").alias("rows_out"),
            (F.col("rows_in") - F.col("rows_out")).cast("bigint").alias("removed"),
            ((F.col("n0") - F.col("n_last")) / F.col("n0") * 100).alias("pct_removed_total"),
        )
    )


def export_products(clean: DataFrame) -> DataFrame:
    """One product per (file, SPU): the fields of its first surviving sheet row.

    ``min_by`` over the sheet row number keeps the row that comes first in the
    file; it aggregates partially before the shuffle.
    """
    first = F.min_by(F.struct(*PRODUCT_FIELDS), F.col("row_no")).alias("p")
    return (
        clean.filter(F.col("spu_id").isNotNull())
        .groupBy("file_name", "spu_id")
        .agg(F.min("load_date").alias("load_date"), first)
        .select("file_name", "spu_id", "load_date", *[F.col(f"p.{c}").alias(c) for c in PRODUCT_FIELDS])
    )
