"""Prices over time: changes between workbooks, price levels, buying windows and how past picks turned out."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resalegap.functions.text import fold_key


def export_price_changes(clean: DataFrame) -> DataFrame:
    """Per variant, each workbook whose resale lowest price or payout differs
    from the variant's previous workbook (compared null-safe).

    A variant listed twice in a workbook counts by its first sheet row.  The
    window partitions by variant, so each partition holds at most one row
    per workbook of that variant.
    """
    first = (
        clean.filter(F.col("sku_id").isNotNull())
        .groupBy("file_name", "sku_id")
        .agg(F.min_by(F.struct("spu_id", "load_date", "cn_lowest", "est_payout"), F.col("row_no")).alias("r"))
        .select("sku_id", "r.*")
    )
    w = Window.partitionBy("sku_id").orderBy("load_date")
    prev = first.select(
        "*",
        F.lag("load_date").over(w).alias("prev_load_date"),
        F.lag("cn_lowest").over(w).alias("prev_cn_lowest"),
        F.lag("est_payout").over(w).alias("prev_est_payout"),
    )
    changed = prev.filter(
        F.col("prev_load_date").isNotNull()
        & (~F.col("cn_lowest").eqNullSafe(F.col("prev_cn_lowest"))
           | ~F.col("est_payout").eqNullSafe(F.col("prev_est_payout")))
    )
    return changed.select(
        "sku_id", "spu_id", "load_date", "prev_load_date", "prev_cn_lowest", "cn_lowest",
        "prev_est_payout", "est_payout",
    )


def opportunity_windows(observations: DataFrame, ratio: Decimal = Decimal("0.85")) -> DataFrame:
    """When each watched variant was worth buying: one row per unbroken run of open observations.

    An observation is open if the product is in stock below ``ratio`` times the resale lowest price.  Rows delivered
    twice count once, incomplete ones not at all; late rows take their place by time.  Counting the closed observations
    before each row numbers the runs, so a variant is sorted once and never gathered.
    """
    rows = observations.dropDuplicates(["seq"]).dropna(subset=["cn_lowest", "offer_price", "in_stock"])
    below = F.col("offer_price").cast("decimal(20,0)") < F.col("cn_lowest").cast("decimal(20,0)") * F.lit(ratio)
    is_open = F.col("in_stock") & (F.col("offer_price") > 0) & (F.col("cn_lowest") > 0) & below
    w = Window.partitionBy("sku_id").orderBy("observed_at", "seq")
    runs = rows.withColumn("is_open", is_open).withColumns({
        "run": F.count_if(~F.col("is_open")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "next_at": F.lead("observed_at").over(w),
    })
    order = F.struct("observed_at", "seq")
    first = F.struct("seq", "spu_id", "style_id", "brand", "size_kr", "goods_no", F.col("observed_at").alias("opened_at"))
    return runs.filter("is_open").groupBy("sku_id", "run").agg(
        F.min_by(first, order).alias("f"), F.max_by(F.struct("next_at"), order).alias("l"), F.count("*").alias("observations"),
        F.min(F.col("offer_price") - F.col("cn_lowest")).alias("best_cn_margin"),
    ).select("f.seq", "sku_id", "f.spu_id", "f.style_id", "f.brand", "f.size_kr", "f.goods_no", "f.opened_at",
             F.col("l.next_at").alias("closed_at"), "observations", "best_cn_margin")


def first_prices(clean: DataFrame) -> DataFrame:
    """Per workbook date and variant, the payout, lowest price and brand of its first sheet row."""
    fields = F.struct("brand", "cn_lowest", "est_payout")
    return clean.filter(F.col("sku_id").isNotNull()).groupBy("load_date", "sku_id").agg(F.min_by(fields, F.col("row_no")).alias("r")).select(
        "load_date", "sku_id", "r.*")


def brand_price_index(clean: DataFrame) -> DataFrame:
    """Each brand's resale price level by workbook date, 100 on the first, free of changes in what is listed.

    Each step is the geometric mean of the price ratios of the variants that also had a price on the workbook date
    before.  A date without such variants repeats the level.
    """
    dates = sorted(r.load_date for r in clean.select("load_date").distinct().collect() if r.load_date)
    if not dates:
        return clean.sparkSession.createDataFrame([], "load_date date, brand string, matched bigint, price_index double")
    priced = first_prices(clean.filter(F.col("brand").isNotNull() & (F.col("cn_lowest") > 0)))
    before = F.create_map(*[F.lit(d) for pair in zip(dates[1:], dates) for d in pair]) if len(dates) > 1 else F.lit(None).cast("map<date,date>")
    w = Window.partitionBy("sku_id").orderBy("load_date")
    same = F.lag("load_date").over(w) == before[F.col("load_date")]
    steps = priced.select("load_date", fold_key("brand").alias("brand"),
                          F.when(same, F.ln("cn_lowest") - F.ln(F.lag("cn_lowest").over(w))).alias("step"))
    moves = steps.groupBy("brand", "load_date").agg(F.count("step").alias("matched"), F.avg("step").alias("move"))
    days = F.explode(F.array(*map(F.lit, dates))).alias("load_date")
    level = F.sum(F.coalesce("move", F.lit(0.0))).over(Window.partitionBy("brand").orderBy("load_date"))
    return moves.select("brand").distinct().select("brand", days).join(moves, ["brand", "load_date"], "left").select(
        "load_date", "brand", F.coalesce("matched", F.lit(0)).alias("matched"), (100 * F.exp(level)).alias("price_index"))


def pick_ratio_backtest(picks: DataFrame, clean: DataFrame, ratios: list[Decimal], days: int = 7) -> DataFrame:
    """For each ratio, its picks, how many could be settled ``days`` later, how many at a profit, and the profit.

    ``picks`` are those of the greatest ratio, which hold all others, so one join serves every ratio.  A pick is settled
    at the variant's payout in the workbook of exactly that later date.
    """
    later = first_prices(clean).filter(F.col("est_payout") != 0).select(
        "sku_id", F.date_sub("load_date", days).alias("snap_date"), F.col("est_payout").alias("later_payout"))
    settled = picks.select("sku_id", "snap_date", "offer_price", "cn_lowest").join(later, ["sku_id", "snap_date"], "left")
    profit = F.col("later_payout") - F.col("offer_price")
    rows, sums = [], []
    for i, ratio in enumerate(ratios):
        taken = F.col("offer_price").cast("decimal(20,0)") < F.col("cn_lowest").cast("decimal(20,0)") * F.lit(ratio)
        sums += [F.count_if(taken).alias(f"picks{i}"), F.count(F.when(taken, profit)).alias(f"settled{i}"),
                 F.count_if(taken & (profit > 0)).alias(f"profitable{i}"), F.sum(F.when(taken, profit)).alias(f"profit{i}")]
        rows.append(F.struct(F.lit(ratio).cast("decimal(3,2)").alias("ratio"), F.col(f"picks{i}").alias("picks"), F.col(f"settled{i}").alias("settled"),
                             F.col(f"profitable{i}").alias("profitable"), F.coalesce(f"profit{i}", F.lit(0)).alias("profit")))
    return settled.agg(*sums).select(F.inline(F.array(*rows)))
