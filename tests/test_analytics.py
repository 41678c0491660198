"""Statistics without a SQL statement, checked against brute force, bounds or held-out data."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendspark.operators import credit_models, reports, scorecard, sketches, staging
from lendspark.sources.inputs import loan_extract


def pava(rates, weights):
    """Weighted pool-adjacent-violators, written out plainly."""
    blocks = [[r, w, 1] for r, w in zip(rates, weights)]
    i = 0
    while i < len(blocks) - 1:
        if blocks[i][0] > blocks[i + 1][0]:
            r0, w0, n0 = blocks[i]
            r1, w1, n1 = blocks.pop(i + 1)
            blocks[i] = [(r0 * w0 + r1 * w1) / (w0 + w1), w0 + w1, n0 + n1]
            i = max(i - 1, 0)
        else:
            i += 1
    out = []
    for r, _, n in blocks:
        out += [r] * n
    return out


def test_isotonic_fit_equals_pool_adjacent_violators(spark, data_root):
    loans = reports.matured_loans(loan_extract(spark, f"{data_root}/sf0.01"))
    got = scorecard.isotonic_default_by_subgrade(loans).toPandas()
    order = sorted(got.sub_grade, key=lambda s: (s[0], int(s[1])))
    got = got.set_index("sub_grade").loc[order]
    expected = pava(list(got.default_rate), list(got.n_loans))
    assert np.allclose(got.fitted_rate, expected, atol=1e-9)
    assert all(np.diff(got.fitted_rate) >= -1e-12)
    assert math.isclose((got.fitted_rate * got.n_loans).sum(), (got.default_rate * got.n_loans).sum(), rel_tol=1e-9)


def _titles_by_hand(loans_pdf: pd.DataFrame) -> pd.DataFrame:
    def norm(s):
        return None if s is None else " ".join(unicodedata.normalize("NFKC", s).split()).lower()
    t = loans_pdf.assign(title=loans_pdf.employer_title.map(norm))
    t = t[t.title.notna() & (t.title != "")]
    return t.groupby("title").agg(n_loans=("is_default", "size"), n_defaults=("is_default", "sum")).reset_index()


def test_top_titles_and_heavy_hitters_match_brute_force(spark, odd):
    loans = reports.all_loans(loan_extract(spark, odd))
    pdf = loans.select("employer_title", "is_default").toPandas()
    exact = _titles_by_hand(pdf).sort_values(["n_loans", "title"], ascending=[False, True])
    top = sketches.top_employer_titles(loans).toPandas()
    assert list(top.title) == list(exact.title[:20]) and list(top.n_loans) == list(exact.n_loans[:20])
    assert list(top["rank"]) == list(range(1, len(top) + 1))
    n = exact.n_loans.sum()
    hh = sketches.heavy_hitter_titles(loans).toPandas().set_index("title")
    counts = exact.set_index("title").n_loans
    assert set(counts[counts >= 0.01 * n].index) <= set(hh.index)
    assert all(counts[t] >= 0.005 * n and abs(hh.est_loans[t] - counts[t]) <= 0.005 * n for t in hh.index)


def test_title_normaliser_folds_case_space_and_width(spark):
    # made-up titles with full-width letters, a no-break space and odd spacing
    df = spark.createDataFrame([("  Senior  NURSE ",), ("ｓｅｎｉｏｒ nurse",), (" ",), (None,)], "t string")
    got = [r[0] for r in df.select(sketches.normalise_title("t")).collect()]
    assert got == ["senior nurse", "senior nurse", "", None]


def test_approximate_quantiles_and_distinct_counts_within_bounds(spark, odd):
    raw = loan_extract(spark, odd)
    typed = staging.typed_loans(raw)
    incomes = np.sort(typed.where("annual_income IS NOT NULL").select("annual_income").toPandas().annual_income.values)
    n = len(incomes)
    for row in sketches.approx_income_quantiles(typed).collect():
        below = np.searchsorted(incomes, row.income, side="left")
        at_or_below = np.searchsorted(incomes, row.income, side="right")
        assert row.income in incomes
        assert below <= row.q * n + 0.01 * n and at_or_below >= row.q * n - 0.01 * n
    exact = raw.groupBy("addr_state").agg(F.count_distinct("zip_code").alias("x")).toPandas()
    exact = {r.addr_state: r.x for r in exact.itertuples()}
    for row in sketches.approx_distinct_zip_by_state(raw).collect():
        assert abs(row.approx_zips - exact[row.addr_state]) <= 0.05 * exact[row.addr_state]


def test_default_model_beats_chance_on_the_holdout_year(spark, data_root, tmp_path):
    raw = loan_extract(spark, f"{data_root}/sf0.01")
    from lendspark.operators.extract import maturity_filter
    matured = reports.with_flags(staging.stage_loans(maturity_filter(raw)))
    every = reports.with_flags(staging.stage_loans(raw))
    out = credit_models.pd_logistic_model(matured, every).toPandas()
    assert out.pd.between(0, 1).all()
    held = out[out.row_set == "holdout"]
    pos, neg = held[held.is_default == True].pd.values, held[held.is_default == False].pd.values  # noqa: E712
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert auc >= 0.60
    assert abs(held.pd.mean() - held.is_default.mean()) <= 0.25 * held.is_default.mean()
    open_rows = out[out.row_set == "open"]
    assert open_rows.is_default.isna().all()
    assert len(open_rows) == every.where(F.col("risk_status").isin("current", "late", "grace_period")).count()


def test_kmeans_recovers_separated_segments(spark):
    # made-up borrowers in three well separated groups
    rng = np.random.default_rng(1)
    rows = []
    for g, (inc, dti, util, rate) in enumerate([(30_000, 35, 90, 25), (80_000, 15, 40, 12), (200_000, 5, 10, 6)]):
        for i in range(60):
            rows.append((f"{g}-{i}", "A", float(inc * (1 + rng.normal(0, .05))), float(dti + rng.normal(0, 1)),
                         float(util + rng.normal(0, 2)), float(rate + rng.normal(0, .5)),
                         dt.datetime(2015, 1, 1), dt.datetime(2000 - 5 * g, 1, 1), False))
    df = spark.createDataFrame(rows, "loan_id string, grade string, annual_income double, dti double, "
                                     "revolving_utilization double, interest_rate double, issue_date timestamp_ntz, "
                                     "earliest_credit_line_date timestamp_ntz, is_default boolean")
    out = credit_models.borrower_segments_kmeans(df, k=3).toPandas()
    out["group"] = out.loan_id.str[0]
    assert out.groupby("group").segment.nunique().max() == 1
    assert out.groupby("segment").group.nunique().max() == 1


@pytest.mark.parametrize("feature", ["grade", "dti_bucket"])
def test_woe_against_pandas(spark, odd, feature):
    loans = reports.matured_loans(loan_extract(spark, odd))
    got = scorecard.scorecard_woe_bins(loans).where(F.col("feature") == feature).toPandas().set_index("bin")
    src = loans.select(dict(scorecard.scorecard_features())[feature], "is_default").toPandas()
    src.columns = ["bin", "bad"]
    g = src.groupby("bin").bad.agg(["size", "sum"])
    good, bad = (g["size"] - g["sum"]), g["sum"]
    for b in g.index:
        if good[b] > 0 and bad[b] > 0:
            expected = math.log((good[b] / good.sum()) / (bad[b] / bad.sum()))
            assert math.isclose(got.woe[b], expected, rel_tol=1e-9)
        else:
            assert pd.isna(got.woe[b])
