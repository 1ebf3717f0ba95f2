"""Plan inputs and the derived views shared by many plans."""

from functools import cached_property

from pyspark.sql import DataFrame

from sillon.operators import enrichment
from sillon.operators.weather import (
    clean_readings,
    deduplicate_readings,
    add_daily_features,
)
from sillon.sources.enriched import EnrichedStore
from sillon.sources.raw import RawInputs


class FarmData(RawInputs):
    """Raw inputs with lazy cleaned and enriched views.

    The directory may also be the output of the enrichment job. In that case the views are plain scans, so any number
    of reports can be run without cleaning the weather again.
    """

    @cached_property
    def stored(self) -> EnrichedStore | None:
        """The enriched store, or None if it is missing or the directory also has raw cycles, which may be newer."""
        store = EnrichedStore(self.spark, self.folder)
        return store if store.exists() and not self.holds("production") else None

    def clean_weather(self) -> DataFrame:
        """Return cleaned weather with one row per site and day."""
        return (
            self.stored.daily_weather()
            if self.stored
            else clean_readings(self.readings())
        )

    def enriched(self) -> DataFrame:
        """Return cycles with all enriched columns."""
        if self.stored:
            return self.stored.cycles()
        return enrichment.enrich_cycles(
            self.cycles(), self.clean_weather(), self.plots(), self.quotes()
        )

    def flagged_cycles(self) -> DataFrame:
        """Return cycles with alert flags and their underlying metrics, which capping and imputation do not affect."""
        if self.stored:
            return self.stored.cycles()
        return enrichment.with_alert_flags(
            self.cycles_with(),
            add_daily_features(deduplicate_readings(self.readings())),
        )

    def cycles_with(
        self, *, weather: bool = False, plot: bool = False, economics: bool = False
    ) -> DataFrame:
        """Return cycles with at least the requested enrichments. Inputs for the other enrichments are not read."""
        if self.stored:
            return self.stored.cycles()
        cycles = enrichment.nullify_non_finite_measures(self.cycles())
        if weather:
            cycles = enrichment.with_weather(cycles, self.clean_weather())
        if plot:
            cycles = enrichment.with_plot(cycles, self.plots())
        if economics:
            cycles = enrichment.with_economics(cycles, self.quotes())
        return cycles
