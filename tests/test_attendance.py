"""Attendance effects against a regression with one column per site weekday and month."""

import datetime as dt
import os

import numpy as np
import pytest

from canteencast.operators import attendance
from canteencast.plans import evaluation
from tests.support import data_root

LAYOUT = "site_id bigint, date date, people double, " + ", ".join(f"{term} double" for term in attendance.TERMS)


def plain(rows):
    """Coefficients and standard errors from the whole table of columns."""
    levels = sorted({(r["site_id"], r["date"].weekday()) for r in rows})
    months = sorted({(r["date"].year, r["date"].month) for r in rows})
    x = np.array([[*[float(r[t]) for t in attendance.TERMS], *[(r["site_id"], r["date"].weekday()) == level for level in levels],
                   *[(r["date"].year, r["date"].month) == month for month in months]] for r in rows], dtype=float)
    y = np.log([r["people"] for r in rows])
    coef, _, rank, _ = np.linalg.lstsq(x, y, rcond=1e-10)
    spare, inverse = len(y) - rank, np.linalg.pinv(x.T @ x, rcond=1e-10, hermitian=True)
    out = {}
    for i, term in enumerate(attendance.TERMS):
        determined = np.linalg.matrix_rank(np.delete(x, i, axis=1), tol=1e-7) < np.linalg.matrix_rank(x, tol=1e-7)
        error = np.sqrt(((y - x @ coef) ** 2).sum() / spare * inverse[i, i]) if spare else None
        out[term] = (sum(r[term] != 0 for r in rows), coef[i], np.expm1(coef[i]), error) if determined else (sum(r[term] != 0 for r in rows), None, None, None)
    return out


def check(found, expected):
    rows = {r.term: tuple(r)[1:] for r in found.collect()}
    assert list(rows) == attendance.TERMS
    for term, values in rows.items():
        assert [v is None for v in values] == [v is None for v in expected[term]], term
        np.testing.assert_allclose([v for v in values if v is not None], [v for v in expected[term] if v is not None], rtol=1e-6, atol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_effects_of_delivered_head_counts(spark, folder):
    data = os.path.join(data_root(), folder)
    rows = [r.asDict() for r in evaluation.attendance_days(spark, data).collect()]
    assert len(rows) > 100 and all(r["people"] >= 30 and r["date"].weekday() < 5 for r in rows)
    check(evaluation.attendance_effects(spark, data), plain(rows))


def made_up_days(count, scale=1.0):
    """Head counts with a known effect of events, invented for the test; two terms always occur together, others never."""
    rng, rows = np.random.default_rng(3), []
    for i in range(count):
        day = dt.date(2022, 3, 1) + dt.timedelta(i)
        if day.weekday() < 5:
            for site in (1, 2):
                event, rain, both = rng.random(3) < (0.1, 0.3, 0.2)
                people = (scale if site == 1 else 1) * 100 * site * np.exp(-0.4 * event + 0.1 * day.month + 0.01 * rng.normal())
                rows.append((site, day, float(people), float(event), 0.0, float(both), float(both), 0.0, 0.0, 0.0, float(rain), float(rng.normal())))
    return rows


def test_terms_that_cannot_be_told_apart_are_null(spark):
    rows = made_up_days(150)
    found = attendance.attendance_effects(spark.createDataFrame(rows, LAYOUT))
    check(found, plain([dict(zip(["site_id", "date", "people", *attendance.TERMS], r)) for r in rows]))
    by_term = {r.term: r for r in found.collect()}
    assert abs(by_term["is_event"].coefficient + 0.4) < 0.02
    assert by_term["is_holiday_adjacent"].days > 0 and by_term["is_holiday_adjacent"].coefficient is None
    scaled = {r.term: r for r in attendance.attendance_effects(spark.createDataFrame(made_up_days(150, 7.0), LAYOUT)).collect()}
    assert abs(scaled["is_event"].coefficient - by_term["is_event"].coefficient) < 1e-9


@pytest.mark.parametrize("count", [0, 1, 8])
def test_few_rows_still_give_every_term(spark, count):
    found = attendance.attendance_effects(spark.createDataFrame(made_up_days(count), LAYOUT)).collect()
    assert [r.term for r in found] == attendance.TERMS
    assert all(r.std_error is None for r in found)
