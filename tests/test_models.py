"""Tests for models against NumPy, held-out data and synthetic data with known structure."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from barlab import schemas
from barlab.models import bad_prints, ranges, regimes, win_probability
from barlab.models.autoregression import return_autoregression
from barlab.models.factors import compute_return_factors
from barlab.models.risk_parity import risk_parity_weights
from barlab.plans.inputs import load_bars
from barlab.plans.learning import queries
from barlab.sources.scratch import checkpoint
from barlab.sources.tables import scan_input
from tests.builders import make_bars_df, make_closes_from_returns, day, make_df
from tests.compare import run_reference_sql, to_sorted_pandas

CUTOFF_DATE = dt.date(2024, 1, 1)


def load_2024_returns(input_dir):
    """Return 2024 daily returns pivoted to one row per symbol and one column per date."""
    analysis_pdf = to_sorted_pandas(run_reference_sql("analyze_bars", input_dir))
    analysis_pdf = analysis_pdf[pd.to_datetime(analysis_pdf["date"]).dt.year == 2024]
    return analysis_pdf.pivot(index="symbol", columns="date", values="daily_return")


def test_collinear_lags_yield_null_coefficients(spark):
    bars_df = make_bars_df(spark, {"SEESAW": [3.0, 7.0] * 50, "STILL": [0.1] * 100})
    assert {row[1:] for row in return_autoregression(bars_df).collect()} == {
        (97, *[None] * 5)
    }


def test_factor_count_does_not_exceed_matrix_rank(spark):
    returns = np.random.default_rng(1).normal(0, 0.01, 150)
    bars_df = make_bars_df(
        spark,
        {
            f"S{scale}": make_closes_from_returns(returns * scale)
            for scale in (1, 2, 3, 4)
        },
    )
    assert [row[1::2] for row in compute_return_factors(bars_df, 2024).collect()] == [
        (1, approx(1))
    ] * 4


def compute_brier_score(scored_pdf, sample_role, baseline_probability=None):
    sample_pdf = scored_pdf[scored_pdf["sample_role"] == sample_role]
    return (
        (
            sample_pdf["outcome"].eq(1)
            - (baseline_probability or sample_pdf["win_probability"])
        )
        ** 2
    ).mean()


def test_win_model_beats_baseline_on_train_and_generalizes_to_test(spark, markets):
    scored_pdf = queries.trade_win_model(spark, markets["sample"]).toPandas()
    base_rate = scored_pdf.query("sample_role == 'train'")["outcome"].eq(1).mean()
    assert compute_brier_score(scored_pdf, "train") < compute_brier_score(
        scored_pdf, "train", base_rate
    )
    assert compute_brier_score(scored_pdf, "test") <= 1.05 * compute_brier_score(
        scored_pdf, "test", base_rate
    )


def test_win_model_fits_only_on_training_rows(spark):
    rng = np.random.default_rng(2)
    features = list(win_probability.entry_features())
    trades_pdf = pd.DataFrame(rng.normal(size=(900, len(features))), columns=features)
    trades_pdf["sample_role"] = ["train", "test", "other"] * 300
    trades_pdf["outcome"] = np.where(
        (trades_pdf["trend"] > 0) == (trades_pdf["sample_role"] == "train"), 1, -1
    )
    trades_df = spark.createDataFrame(trades_pdf)
    model = win_probability.fit_win_model(trades_df)
    scored_pdf = trades_df.select(
        "*", win_probability.win_probability(model)
    ).toPandas()
    assert (
        compute_brier_score(scored_pdf, "train") < 0.12
        and compute_brier_score(scored_pdf, "test") > 0.5
    )


def test_range_forecast_beats_mean_baseline_on_prior_year(spark, markets):
    bars_df = load_bars(spark, markets["sample"]).where(f"date < '{CUTOFF_DATE}'")
    forecast_pdf = to_sorted_pandas(
        ranges.forecast_ranges(bars_df, dt.date(2023, 1, 1))
    )
    mae = (
        forecast_pdf[["forecast", "baseline"]]
        .sub(forecast_pdf["actual"], axis=0)
        .abs()
        .mean()
    )
    assert mae["forecast"] < mae["baseline"]


def test_range_forecast_has_no_lookahead_bias(spark, markets):
    bars_df = checkpoint(load_bars(spark, markets["odd"]))
    date_filter = "date <= '2024-03-01'"
    truncated_pdf = to_sorted_pandas(
        ranges.forecast_ranges(bars_df.where(date_filter), CUTOFF_DATE)
    )
    full_pdf = to_sorted_pandas(
        ranges.forecast_ranges(bars_df, CUTOFF_DATE).where(date_filter)
    )
    np.testing.assert_allclose(
        truncated_pdf["forecast"], full_pdf["forecast"], rtol=1e-8
    )
    assert (
        ranges.forecast_ranges(bars_df, dt.date(2000, 1, 1))
        .where("forecast != baseline")
        .isEmpty()
    )


def test_detects_injected_high_volatility_regimes(spark):
    is_turbulent = np.arange(400) % 200 >= 140
    rng = np.random.default_rng(3)
    scales = {
        f"S{n}": rng.uniform(0.002, 0.02) * np.where(is_turbulent, 3, 1)
        for n in range(30)
    }
    bars_df = make_bars_df(
        spark,
        {
            symbol: make_closes_from_returns(rng.normal(0, scales[symbol]))
            for symbol in scales
        },
    )
    labels = to_sorted_pandas(regimes.classify_daily_regimes(bars_df), "date")["regime"]
    assert (labels.eq(regimes.TURBULENT) == is_turbulent).mean() > 0.95


def test_flags_injected_anomalies_that_pass_validation_rules(spark):
    rng = np.random.default_rng(4)
    histories = []
    for index in range(12):
        scale = 0.003 * (1 + index)
        closes = np.array(make_closes_from_returns(rng.normal(0, scale, 399)))
        opens = np.append(100, closes[:-1]) * np.exp(rng.normal(0, scale / 3, 400))
        wicks = np.exp(np.abs(rng.normal(0, scale / 2, (2, 400))))
        history = {
            "symbol": f"S{index:02}",
            "date": map(day, range(400)),
            "open": opens,
        }
        history["high"] = np.maximum(opens, closes) * wicks[0]
        history["low"] = np.minimum(opens, closes) / wicks[1]
        history |= {"close": closes, "volume": rng.lognormal(10, 0.3, 400).astype(int)}
        histories.append(pd.DataFrame(history))
    bars_pdf = pd.concat(histories, ignore_index=True)
    bars_pdf.loc[100, list(schemas.PRICES)] *= 1.1
    bars_pdf.loc[1500, "high"] *= 2
    bars_pdf.loc[2900, "low"] /= 10
    bars_pdf.loc[4500, "volume"] *= 1000
    bars_pdf.loc[4600, "close"] *= 10
    # A persistent price gap and an unannounced split are real moves and must not be flagged.
    bars_pdf.loc[600:799, list(schemas.PRICES)] *= 1.4
    bars_pdf.loc[1000:1199, list(schemas.PRICES)] /= 2

    bars_df = make_df(spark, bars_pdf.to_dict("records"), schemas.BARS)
    scores_pdf = to_sorted_pandas(bad_prints.score_bad_prints(bars_df))
    assert scores_pdf.index[scores_pdf["suspect"]].tolist() == [100, 1500, 2900, 4500]
    assert scores_pdf.index[scores_pdf["breaks_rules"]].tolist() == [4600]
    anomalous_features = scores_pdf["oddest_feature"][[1500, 2900, 4500]]
    assert anomalous_features.tolist() == ["high_wick", "low_wick", "volume_spike"]
