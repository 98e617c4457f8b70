"""A landing folder seen as raw and clean tables.

Jobs take a SparkSession and the landing folder; the catalog reads each raw
table once per job and applies its cleaner lazily, so a job's whole plan,
cleaning included, is optimised by Catalyst as one query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.plans.cleaners import CLEANERS, Cleaned
from fundlake.schemas import clean_schema
from fundlake.sinks.tables import cleaned_landing
from fundlake.sources.landing import path_exists, read_table


# Session setting naming a cleaning run's output folder for reports to read.
CLEANED_DIR_CONF = "fundlake.cleaned.dir"


class Landing:
    """Raw and clean tables of one landing folder.

    With ``cleaned`` naming the output folder of a cleaning run (default: the
    session setting ``fundlake.cleaned.dir``), clean tables are read from its
    ``cleaned_<name>`` folders where present, so reports over a large landing
    are not re-cleaned every time. The run recorded which landing folder it
    cleaned; asking for another one's tables is an error.
    """

    def __init__(self, spark: SparkSession, root: str, cleaned: str | None = None):
        self.spark = spark
        self.root = root
        self.cleaned_root = cleaned or spark.conf.get(CLEANED_DIR_CONF, None) or None
        if self.cleaned_root is not None:
            source = cleaned_landing(spark, self.cleaned_root)
            if source != root.rstrip("/"):
                raise ValueError(f"{self.cleaned_root} holds clean tables of {source}, not of {root}")
        self._raw: dict[str, DataFrame] = {}
        self._cleaned: dict[str, Cleaned] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.root, name)
        return self._raw[name]

    def cleaned(self, name: str) -> Cleaned:
        if name not in self._cleaned:
            self._cleaned[name] = CLEANERS[name](self.raw(name))
        return self._cleaned[name]

    def clean(self, name: str) -> DataFrame:
        if self.cleaned_root is not None:
            stored = f"{self.cleaned_root.rstrip('/')}/cleaned_{name}"
            if path_exists(self.spark, stored):
                return self.spark.read.schema(clean_schema(name)).parquet(stored)
        return self.cleaned(name).table
