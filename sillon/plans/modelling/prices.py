"""Price forecasting, forecast evaluation and lookup of stored forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.execution import new_checkpoint_path
from sillon.models import prices
from sillon.models.price_curve import CurveSettings
from sillon.models.prices import (
    DEFAULT_SETTINGS,
    HORIZON_WEEKS,
    PER_CROP,
    PER_MARKET,
    weekly_prices,
)
from sillon.operators.lookups import filter_by_values
from sillon.schemas import DATE, STRING, double_fields, build_schema
from sillon.sources.raw import RawInputs
from sillon.sources.stored import read_stored, store

FORECASTS = "previsions"
MARKET_FORECASTS = "previsions_marches"
FORECAST_SCHEMA = build_schema(
    culture=STRING, semaine=DATE, **double_fields(*prices.FORECAST_PRICES)
)


def store_crop_forecasts(
    quotes: DataFrame,
    model_dir: str,
    horizon: int = HORIZON_WEEKS,
    settings: CurveSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast each crop's price across all markets, then store and return the forecasts."""
    forecasts = prices.forecast(
        weekly_prices(quotes, PER_CROP), PER_CROP, horizon, settings
    )
    return store(forecasts.select(*FORECAST_SCHEMA.names), f"{model_dir}/{FORECASTS}")


def price_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = HORIZON_WEEKS,
    interval_width: float = DEFAULT_SETTINGS.interval_width,
) -> DataFrame:
    """Forecast each crop's price, by default for 26 weeks with an 80% prediction interval, and store the forecasts."""
    quotes = RawInputs(spark, data_dir).quotes()
    settings = CurveSettings(interval_width=interval_width)
    return store_crop_forecasts(
        quotes, output_dir or new_checkpoint_path(spark, "models"), horizon, settings
    )


def market_price_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = HORIZON_WEEKS,
    interval_width: float = DEFAULT_SETTINGS.interval_width,
) -> DataFrame:
    """Forecast prices per crop and market, by default for 26 weeks, and store the forecasts."""
    history = weekly_prices(RawInputs(spark, data_dir).quotes(), PER_MARKET)
    forecasts = prices.forecast(
        history, PER_MARKET, horizon, CurveSettings(interval_width=interval_width)
    )
    return store(
        forecasts,
        f"{output_dir or new_checkpoint_path(spark, 'models')}/{MARKET_FORECASTS}",
    )


def price_bands(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON_WEEKS,
    interval_width: float = 0.9,
    changepoint_prior_scale: float = DEFAULT_SETTINGS.changepoint_prior_scale,
) -> DataFrame:
    """Compute each crop's prediction interval over its history and horizon, and flag weeks priced outside it."""
    settings = CurveSettings(
        changepoint_prior_scale=changepoint_prior_scale, interval_width=interval_width
    )
    history = weekly_prices(RawInputs(spark, data_dir).quotes(), PER_CROP)
    return prices.bands(
        prices.fitted_weeks(history, PER_CROP, horizon, settings), PER_CROP
    )


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each crop's fitted and forecast prices into trend and yearly seasonality."""
    components = ("tendance", "effet_annuel", F.col("prix_predit").alias("prix_ajuste"))
    return _fit_crop_prices(spark, data_dir).select(
        "culture", "semaine", "futur", "prix_reel", *components
    )


def forecast_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-sample error (MAPE) of each crop's price model."""
    return prices.in_sample_error(_fit_crop_prices(spark, data_dir), PER_CROP)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the price model on the last 26 weeks of each market series against a naive last-value baseline."""
    return prices.backtest(
        weekly_prices(RawInputs(spark, data_dir).quotes(), PER_MARKET), PER_MARKET
    )


def price_history_with_forecast(
    spark: SparkSession, data_dir: str, model_dir: str, crop: str | None = None
) -> DataFrame:
    """Return one series per crop: its weekly price history followed by the forecast stored in ``model_dir``."""
    history = weekly_prices(
        filter_by_values(RawInputs(spark, data_dir).quotes(), culture=crop), PER_CROP
    )
    return prices.history_then_forecast(
        history, _read_stored_forecasts(spark, model_dir, crop)
    )


def forecast_lookup(
    spark: SparkSession, model_dir: str, crop: str | None = None
) -> DataFrame:
    """Return the stored forecasts in whole francs, optionally filtered to one crop."""
    return prices.in_whole_francs(_read_stored_forecasts(spark, model_dir, crop))


def _read_stored_forecasts(
    spark: SparkSession, model_dir: str, crop: str | None
) -> DataFrame:
    return filter_by_values(
        read_stored(spark, f"{model_dir}/{FORECASTS}", FORECAST_SCHEMA), culture=crop
    )


def _fit_crop_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.fitted_weeks(
        weekly_prices(RawInputs(spark, data_dir).quotes(), PER_CROP), PER_CROP
    )
