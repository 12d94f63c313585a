"""Test estimates against brute-force pandas implementations and learned models against holdout data."""

from datetime import date
from itertools import takewhile

import numpy as np
import pandas as pd
import pytest

from cohortcast import schemas
from cohortcast.config import LEVELS, MONTHLY, WEEKLY
from cohortcast.learning import early_signals
from cohortcast.learning.bootstrap import lifetime_intervals
from cohortcast.learning.clusters import reseed_empty_clusters
from cohortcast.learning.early_signals import (
    fit_first_year_value,
    fit_lapse_risk,
    score_first_year_value,
    score_lapse_risk,
    with_first_year_value,
    with_lapse_label,
)
from cohortcast.learning.hazard import fit_cancellation_hazard
from cohortcast.operators.ledger import subscription_terms
from cohortcast.queries import estimates
from cohortcast.queries.ledger_sql import SUBSCRIPTION_TERMS
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_sorted,
    subscriber,
    subscribers,
    make_subscription,
)

WEEKS = WEEKLY.payment_columns
MONTHS = MONTHLY.payment_columns
OPERATOR_KEYS = ["country", "network_operator"]
NULL = "<null>"


def table(tables_dir, query):
    return connect_duckdb(tables_dir).sql(query).df()


def result(report_fn, spark, tables_dir):
    return report_fn(spark, tables_dir).toArrow().to_pandas()


def fill_null_keys(pdf, keys):
    return pdf.fillna(dict.fromkeys(keys, NULL))


def match_groups(fitted_pdf, input_pdf, keys):
    """Pair each result row with its group's input rows, asserting exactly one result row per group."""
    groups = dict(iter(fill_null_keys(input_pdf, keys).groupby(keys)))
    fits = fill_null_keys(fitted_pdf, keys).to_dict("records")
    assert sorted(tuple(fit[key] for key in keys) for fit in fits) == sorted(groups)
    return [(pd.Series(fit), groups[tuple(fit[key] for key in keys)]) for fit in fits]


def assert_close_counts(estimated, exact, column):
    assert_same_rows(estimated.drop_columns(column), exact.drop_columns(column))
    sort_keys = [(name, "ascending") for name in exact.column_names]
    estimated_counts, exact_counts = (
        counts.sort_by(sort_keys)[column].to_numpy() for counts in (estimated, exact)
    )
    assert np.all(
        abs(estimated_counts - exact_counts) <= np.maximum(0.03 * exact_counts, 1)
    )


def test_volume_rollup(spark, tables):
    exact_sql = """
        SELECT (4 - bit_count(grouping(country, network_operator, advertiser, joined_week)))::INT AS depth, country,
               network_operator, advertiser, joined_week, count(*) AS row_count, count(DISTINCT tracking_id) AS volume
        FROM weekly_subscribers GROUP BY ROLLUP (country, network_operator, advertiser, joined_week)"""
    estimated = estimates.approx_volume_rollup(spark, tables).toArrow()
    assert_close_counts(
        estimated, connect_duckdb(tables).sql(exact_sql).to_arrow_table(), "volume"
    )


def test_rolling_payers(spark, tables):
    exact_sql = """
        SELECT network_operator, as_of, count(*) AS payments, sum(amount) AS revenue,
               count(DISTINCT tracking_id) AS payers
        FROM (SELECT *, charged_at::DATE + unnest(range(28))::INT AS as_of FROM (SELECT DISTINCT * FROM ledger_charges))
        WHERE amount > 0 AND tracking_id IS NOT NULL AND isodow(as_of) = 7 GROUP BY ALL"""
    estimated = estimates.approx_rolling_payers(spark, tables).toArrow()
    assert_close_counts(
        estimated, connect_duckdb(tables).sql(exact_sql).to_arrow_table(), "payers"
    )


def test_value_quantiles(spark, tables):
    quantiles_pdf = result(estimates.approx_value_quantiles, spark, tables)
    for cadence in (WEEKLY, MONTHLY):
        input_pdf = table(
            tables,
            f"FROM {cadence.name}ly_subscribers WHERE {cadence.last_payment} IS NOT NULL",
        )
        for fit, group in match_groups(
            quantiles_pdf[quantiles_pdf.cadence == cadence.name],
            input_pdf,
            OPERATOR_KEYS,
        ):
            values = np.sort(group[cadence.payment_columns].sum(axis=1))
            assert (fit.subscribers, fit.mean_value) == pytest.approx(
                (len(values), values.mean())
            )
            for percentile in (50, 90, 99):
                ranks = np.flatnonzero(values == fit[f"p{percentile}"]) + 1
                assert (
                    abs(ranks - percentile / 100 * len(values)).min()
                    <= 0.005 * len(values) + 1
                )


def test_lifetime_intervals_match_normal_approximation(spark, tables):
    input_pdf = table(
        tables,
        "FROM weekly_subscribers WHERE country IS NOT NULL AND week01 > 0 AND week52 IS NOT NULL",
    )
    for fit, group in match_groups(
        result(estimates.lifetime_intervals, spark, tables), input_pdf, ["country"]
    ):
        total_paid = group[WEEKS].sum(axis=1)
        first_paid = group.week01
        assert (fit.subscribers, fit.lifetime) == pytest.approx(
            (len(group), total_paid.sum() / first_paid.sum())
        )
        assert (
            (total_paid / first_paid).min()
            <= fit.lower_bound
            <= fit.upper_bound
            <= (total_paid / first_paid).max()
        )
        if len(group) >= 500:
            std_error = (
                np.sqrt(((total_paid - fit.lifetime * first_paid) ** 2).sum())
                / first_paid.sum()
            )
            normal_interval = (
                fit.lifetime - 1.645 * std_error,
                fit.lifetime + 1.645 * std_error,
            )
            assert (fit.lower_bound, fit.upper_bound) == pytest.approx(
                normal_interval, abs=0.5 * std_error
            )


def test_lifetime_intervals_are_accurate_and_deterministic_with_distinct_amounts(spark):
    payment_exprs = (f"pmod(xxhash64(id), 1000) / 997 AS {week}" for week in WEEKS[1:])
    input_df = spark.range(12_000).selectExpr(
        "string(id % 2) AS country", "1 + id / 1e4 AS week01", *payment_exprs
    )
    fitted_df = lifetime_intervals(input_df, WEEKLY)
    assert_same_rows(lifetime_intervals(input_df.repartition(7), WEEKLY), fitted_df)
    for fit, group in match_groups(
        fitted_df.toPandas(), input_df.toPandas(), ["country"]
    ):
        std_error = (
            np.linalg.norm(group[WEEKS].sum(axis=1) - fit.lifetime * group.week01)
            / group.week01.sum()
        )
        normal_interval = (
            fit.lifetime - 1.645 * std_error,
            fit.lifetime + 1.645 * std_error,
        )
        assert (fit.lower_bound, fit.upper_bound) == pytest.approx(
            normal_interval, abs=0.5 * std_error
        )


def test_decay_fit_is_no_worse_than_grid_search(spark, tables):
    unpivot_columns = ", ".join(WEEKS[1:])
    points_pdf = table(
        tables,
        f"""
        SELECT country, network_operator, week[5:]::INT - 1.0 AS elapsed, count(*) AS n, sum(paid) / sum(week01) AS rate
        FROM (UNPIVOT weekly_subscribers ON {unpivot_columns} INTO NAME week VALUE paid)
        WHERE country || network_operator IS NOT NULL AND week01 IS NOT NULL GROUP BY 1, 2, 3 HAVING sum(week01) > 0
        QUALIFY count_if(rate > 0) OVER (PARTITION BY country, network_operator) >= 3""",
    )
    heights, decays = np.meshgrid(np.linspace(0, 2, 101), np.linspace(0, 5, 101))
    for fit, group in match_groups(
        result(estimates.fit_decay_curves, spark, tables), points_pdf, OPERATOR_KEYS
    ):
        unscaled_curves = (
            group.elapsed.to_numpy() ** -np.append(decays, fit.decay)[:, None]
        )
        residuals = (
            group.rate.to_numpy()
            - np.append(heights, fit.height)[:, None] * unscaled_curves
        )
        losses = np.average(residuals**2, weights=group.n, axis=1)
        lifetime = 1 + sum(
            fit.height * elapsed**-fit.decay for elapsed in range(1, 104)
        )
        assert (fit.points, fit.loss, fit.two_year_lifetime) == pytest.approx(
            (len(group), losses[-1], lifetime)
        )
        assert fit.loss <= losses.min() + 1e-10


def test_lifetime_intervals_are_accurate_and_deterministic_with_distinct_amounts(spark):
    payment_exprs = (f"pmod(xxhash64(id), 1000) / 997 AS {week}" for week in WEEKS[1:])
    input_df = spark.range(12_000).selectExpr(
        "string(id % 2) AS country", "1 + id / 1e4 AS week01", *payment_exprs
    )
    fitted_df = lifetime_intervals(input_df, WEEKLY)
    assert_same_rows(lifetime_intervals(input_df.repartition(7), WEEKLY), fitted_df)
    for fit, group in match_groups(
        fitted_df.toPandas(), input_df.toPandas(), ["country"]
    ):
        std_error = (
            np.linalg.norm(group[WEEKS].sum(axis=1) - fit.lifetime * group.week01)
            / group.week01.sum()
        )
        normal_interval = (
            fit.lifetime - 1.645 * std_error,
            fit.lifetime + 1.645 * std_error,
        )
        assert (fit.lower_bound, fit.upper_bound) == pytest.approx(
            normal_interval, abs=0.5 * std_error
        )


def test_beta_geometric_fit_is_no_worse_than_grid_search(spark, tables):
    has_cancellation = "bool_or(is_cancelled) OVER (PARTITION BY country, periodicity)"
    terms_pdf = table(tables, f"FROM ({SUBSCRIPTION_TERMS}) QUALIFY {has_cancellation}")
    fitted_pdf = result(estimates.fit_beta_geometric, spark, tables)
    alphas, betas = np.meshgrid(*[np.geomspace(0.01, 100, 81)] * 2)
    for fit, group in match_groups(fitted_pdf, terms_pdf, ["country", "periodicity"]):
        alpha = np.append(alphas, fit.alpha)[:, None]
        beta = np.append(betas, fit.beta)[:, None]
        weeks = np.arange(1, 120)
        survival = np.insert(
            np.cumprod((beta + weeks - 1) / (alpha + beta + weeks - 1), axis=1),
            0,
            1,
            axis=1,
        )
        log_likelihoods = sum(
            count
            * np.log(survival[:, last_week - 1] - is_cancelled * survival[:, last_week])
            for (last_week, is_cancelled), count in group.value_counts(
                ["last_week", "is_cancelled"]
            ).items()
        )
        assert (fit.subscriptions, fit.cancelled) == (
            len(group),
            group.is_cancelled.sum(),
        )
        assert (fit.log_likelihood, fit.expected_weeks) == pytest.approx(
            (log_likelihoods[-1], survival[-1, :104].sum())
        )
        assert fit.log_likelihood >= log_likelihoods.max() - 1e-6
        assert 0.01 <= min(fit.alpha, fit.beta) <= max(fit.alpha, fit.beta) <= 100


def test_vintage_period_factors(spark, tables):
    fitted_pdf = result(estimates.vintage_period_factors, spark, tables).sort_values(
        ["joined_month", "period"]
    )
    groups = table(tables, "FROM monthly_subscribers").groupby(OPERATOR_KEYS)
    assert fitted_pdf.groupby(OPERATOR_KEYS).ngroups == groups.ngroups
    for key, fit in fitted_pdf.groupby(OPERATOR_KEYS):
        cohorts = groups.get_group(key).groupby("joined_month")[MONTHS]
        counts, revenue = (
            cohorts.count().to_numpy(),
            cohorts.sum().clip(lower=0).to_numpy(),
        )
        period_factors = [1.0] * 12
        for _ in range(20):
            vintage_factors = [
                paid.sum() / (n @ period_factors) if n @ period_factors else 0
                for paid, n in zip(revenue, counts)
            ]
            period_factors = [
                paid.sum() / (n @ vintage_factors) if n @ vintage_factors else 0
                for paid, n in zip(revenue.T, counts.T)
            ]
        assert list(fit.observed) == list(counts.ravel())
        assert list(fit.fitted_amount) == pytest.approx(
            np.outer(vintage_factors, period_factors).ravel()
        )
        assert list(fit.fitted_value) == pytest.approx(
            np.repeat(vintage_factors, 12) * sum(period_factors)
        )


def test_payment_state_projection_matches_reference_markov_chain(spark, tables):
    projections = (
        result(estimates.payment_state_projection, spark, tables)
        .sort_values("period")
        .groupby("country")
    )
    countries = table(
        tables, "FROM weekly_subscribers WHERE week01 IS NOT NULL"
    ).groupby("country")
    assert projections.ngroups == countries.ngroups
    for country, group in countries:
        transition_counts, initial_shares = np.zeros((5, 5)), np.zeros(5)
        for first_payment, *later_payments in group[WEEKS].to_numpy().tolist():
            state = 0 if first_payment > 0 else 1
            initial_shares[state] += 1 / len(group)
            for amount in takewhile(np.isfinite, later_payments):
                previous_state = state
                state = 0 if amount > 0 else min(state + 1, 4)
                transition_counts[previous_state, state] += 1
        transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
        transition_matrix = transition_counts / transition_counts.sum(
            axis=1, keepdims=True
        )
        shares = np.array(
            [
                initial_shares @ np.linalg.matrix_power(transition_matrix, steps)
                for steps in range(104)
            ]
        )
        actual_pdf = projections.get_group(country)[
            ["paying_share", "lapsed_share", "expected_payments"]
        ]
        np.testing.assert_allclose(
            actual_pdf,
            np.c_[shares[:, 0], shares[:, 4], shares[:, 0].cumsum()],
            atol=1e-12,
        )


def test_cancellation_hazard_matches_dense_newton_fit(spark, tables):
    factors = ["country", "advertiser", "periodicity"]
    terms_pdf = fill_null_keys(table(tables, SUBSCRIPTION_TERMS), factors)
    design_pdf = pd.get_dummies(
        terms_pdf[factors].assign(base=NULL), prefix_sep="=", dtype=float
    )
    x = design_pdf.to_numpy()
    is_penalized = design_pdf.columns != f"base={NULL}"
    effects = np.where(is_penalized, 0.0, -4.0)
    for _ in range(50):
        expected_events = terms_pdf.days.to_numpy() * np.exp(x @ effects)
        gradient = (
            x.T @ (terms_pdf.is_cancelled.to_numpy() - expected_events)
            - is_penalized * effects
        )
        effects += np.linalg.solve(
            x.T @ (x * expected_events[:, None]) + np.diag(is_penalized), gradient
        )
    fitted_pdf = fill_null_keys(
        result(estimates.learn_cancellation_hazard, spark, tables), ["factor_value"]
    )
    assert len(fitted_pdf) == len(effects)
    fitted_pdf = fitted_pdf.set_index(
        fitted_pdf.factor + "=" + fitted_pdf.factor_value
    ).loc[design_pdf.columns]
    np.testing.assert_allclose(fitted_pdf.multiplier, np.exp(effects), rtol=1e-3)
    np.testing.assert_array_equal(
        fitted_pdf[["subscriptions", "cancelled"]].T,
        [x.sum(axis=0), terms_pdf.is_cancelled @ x],
    )


def test_hazard_converges_with_high_cardinality_nested_factors(spark):
    terms_df = spark.range(30_000).selectExpr(
        "string(id % 1500) AS country",
        "string(id % 3000) AS advertiser",
        "string(id % 7) AS periodicity",
        "pmod(xxhash64(id), 10) <= id % 5 AS is_cancelled",
        "1 + id % 90 AS days",
    )
    fits_by_factor = fit_cancellation_hazard(terms_df).toPandas().groupby("factor")
    terms_pdf = terms_df.toPandas()
    effects = {
        factor: np.log(group.set_index("factor_value").multiplier)
        for factor, group in fits_by_factor
    }
    intercept = effects.pop("base").item()
    residuals = terms_pdf.is_cancelled - terms_pdf.days * np.exp(
        intercept + sum(terms_pdf[name].map(effects[name]) for name in effects)
    )
    for factor, effect in effects.items():
        assert (residuals.groupby(terms_pdf[factor]).sum() - effect).abs().max() < 0.01


def test_hazard_is_zero_without_cancellations(spark):
    terms_df = subscription_terms(
        make_df(spark, schemas.SUBSCRIPTIONS, [make_subscription("a", "2021-01-01")]),
        date(2021, 2, 1),
    )
    multipliers = dict(
        collect_sorted(fit_cancellation_hazard(terms_df), "factor", "multiplier")
    )
    assert multipliers == {"base": 0, "country": 1, "advertiser": 1, "periodicity": 1}


def test_clusters_have_lower_inertia_than_lifetime_quintiles(spark, tables):
    input_pdf = table(
        tables, "FROM monthly_subscribers WHERE month12 IS NOT NULL AND month01 > 0"
    )
    totals_pdf = input_pdf.groupby(list(LEVELS))[MONTHS].sum()
    curves_pdf = totals_pdf[MONTHS[1:]].div(totals_pdf.month01, axis=0)
    fitted_pdf = (
        result(estimates.learn_curve_clusters, spark, tables)
        .set_index(list(LEVELS))
        .sort_index()
    )

    def compute_squared_distances(labels):
        return ((curves_pdf - curves_pdf.groupby(labels).transform("mean")) ** 2).sum(
            axis=1
        )

    np.testing.assert_allclose(fitted_pdf.lifetime, 1 + curves_pdf.sum(axis=1))
    np.testing.assert_allclose(
        fitted_pdf.distance, compute_squared_distances(fitted_pdf.cluster), atol=1e-12
    )
    assert set(fitted_pdf.cluster) == set(range(5))
    assert (
        fitted_pdf.distance.sum()
        < compute_squared_distances(
            (fitted_pdf.lifetime.rank(method="first") - 1) * 5 // len(fitted_pdf)
        ).sum()
    )


def test_empty_cluster_is_reseeded_with_farthest_curve_and_its_duplicates(spark):
    rows = [([rate], 0) for rate in (0.0, 0.0, 0.1, 0.9, 0.9)]
    curves_df = spark.createDataFrame(rows, "curve array<double>, cluster int")
    assert (
        collect_sorted(
            reseed_empty_clusters(curves_df, families=2, length=1), "cluster", "curve"
        )[3:]
        == [(1, [0.9])] * 2
    )
    assert (
        reseed_empty_clusters(curves_df, families=5, length=1)
        .select("cluster")
        .distinct()
        .count()
        == 3
    )


def test_lapse_risk_outperforms_last_payment_baseline(spark, sample_tables):
    input_pdf = table(sample_tables, "FROM weekly_subscribers").dropna(subset=WEEKS[:8])
    is_lapsed = input_pdf[WEEKS[4:8]].max(axis=1) <= 0
    is_train = input_pdf.joined_date < str(estimates.RISK_TRAINED_BEFORE)
    baseline = (input_pdf.week04 > 0).map(
        is_lapsed[is_train].groupby(input_pdf.week04 > 0).mean()
    )
    scored_pdf = result(estimates.learn_lapse_risk, spark, sample_tables)
    assert (len(scored_pdf), scored_pdf.lapsed.sum()) == (
        (~is_train).sum(),
        is_lapsed[~is_train].sum(),
    )
    assert ((scored_pdf.risk - scored_pdf.lapsed) ** 2).mean() < 0.97 * (
        (baseline - is_lapsed)[~is_train] ** 2
    ).mean()


def test_first_year_value_outperforms_scaled_first_payment_baseline(
    spark, sample_tables
):
    input_pdf = table(sample_tables, "FROM weekly_subscribers WHERE week52 IS NOT NULL")
    actual = input_pdf[WEEKS].sum(axis=1)
    is_train = input_pdf.joined_date < str(estimates.VALUE_TRAINED_BEFORE)
    baseline = (
        input_pdf.week01.fillna(0)
        * actual[is_train].sum()
        / input_pdf.week01[is_train].sum()
    )
    expected_pdf = input_pdf.assign(actual_value=actual, baseline_value=baseline)[
        ~is_train
    ]
    scored_pdf = result(estimates.learn_first_year_value, spark, sample_tables)
    value_columns = ["actual_value", "baseline_value"]
    np.testing.assert_allclose(
        *(
            pdf.groupby("tracking_id")[value_columns].sum()
            for pdf in (scored_pdf, expected_pdf)
        ),
        atol=1e-9,
    )
    assert scored_pdf.predicted_value.min() >= 0
    model_error = np.linalg.norm(scored_pdf.predicted_value - scored_pdf.actual_value)
    baseline_error = np.linalg.norm(scored_pdf.baseline_value - scored_pdf.actual_value)
    assert model_error < 0.9 * baseline_error


@pytest.mark.parametrize("training_rows", [0, 3])
def test_early_signals_score_unseen_and_null_features_with_degenerate_training_data(
    spark, training_rows
):
    train_df = subscribers(
        spark, WEEKLY, [subscriber(WEEKLY, "a", "2019-01-01", [1] * 52)] * training_rows
    )
    unseen_row = subscriber(WEEKLY, "b", "2021-01-01", [9], country="ZZ")
    test_df = subscribers(spark, WEEKLY, [{"tracking_id": "all null"}, unseen_row])
    risks_df = score_lapse_risk(fit_lapse_risk(with_lapse_label(train_df)), test_df)
    values_df = score_first_year_value(
        fit_first_year_value(with_first_year_value(train_df)), test_df
    )
    assert [0 <= risk <= 1 for (risk,) in collect_sorted(risks_df, "risk")] == [
        True,
        True,
    ]
    assert np.isfinite(collect_sorted(values_df, "predicted_value")).all()


def test_empty_hash_buckets_are_pruned_without_changing_risk_scores(spark, monkeypatch):
    def make_subscriber(index, advertiser):
        payments = [1] * (1 + index % 7) + [0] * 7
        return subscriber(
            WEEKLY, f"s{index}", "2019-01-01", payments, advertiser=advertiser
        )

    train_rows = [make_subscriber(i, f"a{i % 300}") for i in range(900)]
    labelled_df = with_lapse_label(subscribers(spark, WEEKLY, train_rows))
    test_df = subscribers(
        spark,
        WEEKLY,
        [*train_rows, make_subscriber(900, "unseen"), {"tracking_id": "all null"}],
    )
    pruned_model = fit_lapse_risk(labelled_df)
    assert pruned_model.stages[-1].numFeatures < 2 * 300 + 30

    monkeypatch.setattr(early_signals, "_FEW_BUCKETS", 1 << 30)
    risk_dfs = (
        score_lapse_risk(model, test_df)
        for model in (pruned_model, fit_lapse_risk(labelled_df))
    )
    assert_same_rows(*(df.select("tracking_id", "risk") for df in risk_dfs))
