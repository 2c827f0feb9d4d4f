"""Shared inputs of the jobs over one data root.

A ``RunContext`` holds lazy DataFrames: the typed landed tables, the clean
workbook rows and the current catalogue, which is the newest workbook's
products and sized variants, or empty if its keys fail validation.  The newest workbook's name is found with one
small query over the landing-folder listing and then used as a literal
filter, so the catalogue scan reads only that workbook's row groups.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalegap.operators.cleaning import clean_export
from resalegap.operators.offers import current_offers
from resalegap.plans.catalog import catalog_of, clean_of_file, failed_files
from resalegap.session import use_utc
from resalegap.settings import RunSettings
from resalegap.sources.exports import latest_export_file
from resalegap.sources.tables import Tables


class RunContext:
    def __init__(self, spark: SparkSession, root: str, settings: RunSettings | None = None):
        use_utc(spark)
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)
        self.settings = settings or RunSettings()

    @cached_property
    def export_rows(self) -> DataFrame:
        """Raw workbook rows."""
        return self.tables.export_rows

    @cached_property
    def clean(self) -> DataFrame:
        return clean_export(self.export_rows)

    @cached_property
    def latest(self):
        """(path, file_name, load_date) of the newest workbook."""
        return latest_export_file(self.tables.export_files).first()

    @property
    def business_date(self) -> date:
        return self.settings.business_date or self.latest.load_date

    @cached_property
    def latest_clean(self) -> DataFrame:
        return clean_of_file(self.clean, self.latest.file_name)

    @cached_property
    def loaded_clean(self) -> DataFrame:
        """The newest workbook's clean rows as the daily load accepts them: none if key validation refuses the workbook."""
        refused = failed_files(self.latest_clean, [self.latest.file_name])
        return self.latest_clean.filter(F.lit(not refused))

    @cached_property
    def catalog(self) -> tuple[DataFrame, DataFrame]:
        """Current (products, variants): what the daily load publishes of the newest workbook."""
        return catalog_of(self.loaded_clean)

    @property
    def products(self) -> DataFrame:
        return self.catalog[0]

    @property
    def variants(self) -> DataFrame:
        return self.catalog[1]

    @cached_property
    def current_offers(self) -> DataFrame:
        return current_offers(self.tables.offer_log)
