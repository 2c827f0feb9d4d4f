"""Settings of a daily run, replacing the configuration files of a deployment.

The business day is the date in the newest catalogue export's file name
unless it is given; times of day below are UTC and follow the daily schedule:
the load starts at 07:00, picks are recorded at 08:00 and summarised shortly
after, and the backfill stamps each rebuilt day at noon.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta
from decimal import Decimal

# Brand names to load, comma-separated as typed in the configuration; names
# are trimmed, blanks dropped, and each resolves to one seller-site brand.
CONFIGURED_BRANDS = "korvane, Tessaro ,NORDHALL,Lumetra,Bright,,Orrin,Zelkova,Unknown Label,halvorsen &,Korvane "

# Link templates of the report: the resale marketplace's search and the
# retailer's listing page.
CATALOG_LINK = "https://resale.example.test/search?keyword={style_id}"
OFFER_LINK = "https://store.example.test/products/{goods_no}"


@dataclass(frozen=True)
class ReportView:
    """The report viewer's filters: an exact date, an exact brand and a search text."""

    days_back: int | None = 1
    brand: str | None = "Korvane"
    search: str | None = "GLIDE"


@dataclass(frozen=True)
class RunSettings:
    business_date: date | None = None
    load_time: time = time(7, 0)
    recency: str = "today"
    pick_time: time = time(8, 0)
    summary_delay: timedelta = timedelta(minutes=5)
    summary_lookback: timedelta = timedelta(minutes=10)
    state_check_time: time = time(12, 0)
    backfill_pick_time: time = time(12, 0)
    monitor_interval: str = "30 minutes"
    brands: str = CONFIGURED_BRANDS
    ratio: Decimal = Decimal("0.85")
    tested_ratios: tuple[Decimal, ...] = tuple(Decimal(n) / 100 for n in range(70, 101, 5))
    category: str = "Shoes"
    min_sales: int = 30
    cn_lowest_min: int = 0
    priced_cn_lowest_min: int = 50000
    max_cards: int = 5
    max_diff: int = 10
    max_pct: float = 1.0
    catalog_link: str = CATALOG_LINK
    offer_link: str = OFFER_LINK
    report_view: ReportView = field(default_factory=ReportView)

    def at(self, day: date, t: time) -> datetime:
        return datetime.combine(day, t)

    def end_of_day(self, day: date) -> datetime:
        return datetime.combine(day, time(23, 59, 59))
