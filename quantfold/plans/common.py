"""Shared steps of the jobs: landings → bars → enriched bars → panel store → factors."""

from __future__ import annotations

import hashlib
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.functions import numbers, symbols
from quantfold.operators import calendar, enrich, ingest, panel
from quantfold.operators.enrich import daily_sentiment, enrich_bars, strategy_scores
from quantfold.operators.factors import FACTOR_NAMES, LABEL_NAMES, feature_matrix
from quantfold.operators.ingest import replay_landings
from quantfold.operators.panel import Store, build_store
from quantfold.session import shared_dir
from quantfold.sources.store import StoreTables
from quantfold.sources.tables import Version
from quantfold.streaming.store import ENRICHED_SCHEMA

LANDING_INPUTS = ["history_bars", "index_bars", "spot_snapshots", "news_scores", "strategy_alphas"]
from quantfold.sources.landings import Landings


class Pipeline:
    """The landing tables of one folder and the derived tables every job starts from.

    Each property is a lazily built DataFrame; the same object is reused, so a
    job that reads the panel twice plans it once and Spark reuses the exchange.
    """

    def __init__(self, spark: SparkSession, root: str, reuse: bool = True):
        self.spark, self.root, self.reuse = spark, root, reuse
        shared_dir(spark)  # checkpoints below cut the lineage of the derived tables
        self.landings = Landings(spark, root)
        self._cache: dict[str, object] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def _cut(self, name, build):
        """Build once and checkpoint to the shared folder: later steps plan over a short lineage."""
        return self._get(name, lambda: build().checkpoint(eager=True))

    @property
    def bars(self) -> DataFrame:
        L = self.landings
        return self._get("bars", lambda: replay_landings(L.history_bars, L.index_bars, L.spot_snapshots))

    @property
    def sentiment(self) -> DataFrame:
        return self._get("sentiment", lambda: daily_sentiment(self.landings.news_scores))

    @property
    def alpha_scores(self) -> DataFrame:
        return self._get("alpha_scores", lambda: strategy_scores(self.landings.strategy_alphas))

    def _fingerprint(self) -> str:
        """Key of the landing files (name, size, time; their content is not read) and of the code that builds the store."""
        paths = [f"{self.root}/{name}.parquet" for name in LANDING_INPUTS]
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
        listed = sorted(tuple(map(str, r)) for r in files.select("path", "length", "modificationTime").collect())
        code = [inspect.getsource(module) for module in (calendar, enrich, ingest, numbers, panel, symbols)]
        return hashlib.sha1(repr((listed, code)).encode()).hexdigest()[:20]

    @property
    def _tables(self) -> StoreTables:
        """What was published for these landings.

        It is keyed by the landing files and the code, so a job reuses what another
        job built from the same data and rebuilds it when a landing or the code changed.
        """
        return self._get("tables", lambda: StoreTables(self.spark, f"{shared_dir(self.spark)}/panel-stores/{self._fingerprint()}"))

    def _published_bars(self) -> Version:
        """The version that has the enriched bars; the panel store is only built for jobs that read it."""
        version = self._tables.current()
        if version is None or "enriched" not in version.tables:
            part = self._tables.tables.write_part("enriched", enrich_bars(self.bars, self.sentiment, self.alpha_scores))
            version = self._tables.tables.publish({"enriched": [part]})
        return version

    def _published_store(self) -> Store:
        """The panel store, built from the written bars, so that they are computed and kept once."""
        version = self._published_bars()
        if "panel" in version.tables:
            return self._tables.read(version)
        bars = self._tables.tables.read("enriched", ENRICHED_SCHEMA, version)
        return self._tables.publish_full(build_store(bars), extra={"enriched": version.tables["enriched"]})

    @property
    def enriched(self) -> DataFrame:
        if not self.reuse:
            return self._cut("enriched", lambda: enrich_bars(self.bars, self.sentiment, self.alpha_scores))
        return self._get("enriched", lambda: self._tables.tables.read("enriched", ENRICHED_SCHEMA, self._published_bars()))

    @property
    def store(self) -> Store:
        if self.reuse:
            return self._get("store", self._published_store)

        def build():
            store = build_store(self.enriched)
            return Store(store.calendar.checkpoint(eager=True), store.instruments, store.panel.checkpoint(eager=True))

        return self._get("store", build)

    @property
    def calendar(self) -> DataFrame:
        return self.store.calendar

    @property
    def panel(self) -> DataFrame:
        return self.store.panel

    @property
    def factors_and_labels(self) -> DataFrame:
        """Factors and labels of every panel row, with the panel's close, from one window pass."""
        return self._get(
            "factors_and_labels",
            lambda: feature_matrix(self.panel, FACTOR_NAMES, LABEL_NAMES, keep=["symbol", "date", "session", "close"]),
        )

    @property
    def factors(self) -> DataFrame:
        return self.factors_and_labels.select("symbol", "date", "session", *FACTOR_NAMES)

    @property
    def labels(self) -> DataFrame:
        return self.factors_and_labels.select("symbol", "date", *LABEL_NAMES)


def between(col: str, start, end):
    return (F.col(col) >= F.lit(start).cast("date")) & (F.col(col) <= F.lit(end).cast("date"))
