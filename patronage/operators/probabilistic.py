"""BG/NBD purchase model and Gamma-Gamma spend model.

Formulas follow Fader, Hardie and Lee (2005): the BG/NBD log-likelihood, the
probability a customer is still active, and the conditional expected number
of purchases in the next ``h`` days (their equation 10).  The hypergeometric
function there is evaluated in its Euler-transformed form, whose series
stays finite for customers with thousands of repeat purchases, with a
per-row number of terms chosen from the series' convergence rate and
Taylor series where horizons are long against a customer's history.

Scores are column expressions of (frequency, recency, T) with the parameters
as literals, so scoring is a projection; only the hypergeometric function is
summed by NumPy, for a batch of rows at a time.  Fits minimise a penalised mean negative log-likelihood over the
distinct (x, tx, T) triples, weighted by their counts and cached on the
cluster; each optimiser step is one ``mapInArrow`` job returning per-task
partial sums, and only the parameters, objective and gradient reach the
driver.  Fits of several data sets share these jobs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources.storage import ship_package
from patronage.functions.columns import safe_div
from patronage.functions.ordering import with_scalars
from patronage.functions.quantiles import median

# Annual discount rate and the monthly rate it implies.
ANNUAL_DISCOUNT = 0.10
MONTHLY_DISCOUNT = (1.0 + ANNUAL_DISCOUNT) ** (1.0 / 12.0) - 1.0
DAYS_PER_MONTH = 30


@dataclass(frozen=True)
class BgNbd:
    r: float
    alpha: float
    a: float
    b: float


@dataclass(frozen=True)
class GammaGamma:
    p: float
    q: float
    v: float


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


# ---------------------------------------------------------------- scoring


def p_alive(m: BgNbd, x="frequency", tx="recency", T="T") -> Column:
    """Probability the customer is still active; exactly 1 with no repeat purchase."""
    x, tx, T = _c(x).cast("double"), _c(tx).cast("double"), _c(T).cast("double")
    log_odds = (
        F.lit(math.log(m.a))
        - F.log(F.lit(m.b) + x - 1)
        + (F.lit(m.r) + x) * (F.log(F.lit(m.alpha) + T) - F.log(F.lit(m.alpha) + tx))
    )
    return F.when(x > 0, F.lit(1.0) / (F.lit(1.0) + F.exp(log_odds))).otherwise(F.lit(1.0))


# Up to here the power series around 0 is summed; beyond, Taylor series carry the function on.
SERIES_END = 0.9
TAYLOR_TERMS = 80


def _power_series(A: np.ndarray, B: np.ndarray, C: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hypergeometric function and its slope at each ``z`` by the series around 0."""
    tiny = -math.log(1e-16)
    terms = np.ceil(tiny / -np.log(z)) + 60
    # With a large C - A - B the terms fall fast whatever the argument.
    by_excess = np.ceil(C * np.expm1(tiny / (C - A - B))) + 60
    terms = np.where(z <= SERIES_END, terms, np.fmin(terms, by_excess))
    terms = np.where(z > 0, terms, 1)
    # Rows that need the most terms come first, so those still going are a slice.
    order = np.argsort(-terms, kind="stable")
    going = len(z) - np.searchsorted(terms[order][::-1], np.arange(terms.max(initial=0)), side="right")
    a, b, c, x = (v[order] for v in (A, B, C, z))
    u, w, dw = np.ones(len(z)), np.zeros(len(z)), np.zeros(len(z))
    for j, n in enumerate(going):
        w[:n] += u[:n]
        dw[:n] += j * u[:n]
        u[:n] *= x[:n] * (a[:n] + j) * (b[:n] + j) / ((c[:n] + j) * (j + 1.0))
    value, slope = np.empty(len(z)), np.empty(len(z))
    value[order], slope[order] = w, np.where(x > 0, dw / x, a * b / c)
    return value, slope


def _taylor_step(A, B, C, z0, t, w, dw) -> tuple[np.ndarray, np.ndarray]:
    """Value and slope at ``z0 + t`` from those at ``z0``."""
    # u and v are two neighbouring terms, w and dw the sums of terms and of terms times their power.
    u, v = w, dw * t
    w, dw = u + v, v
    for n in range(TAYLOR_TERMS + 1):
        back = (n + 1) * ((1.0 - z0 * 2) * n + C - (A + B + 1) * z0)
        new = ((n + A) * (n + B) * t * t * u - back * t * v) / (z0 * (1.0 - z0) * (n + 2) * (n + 1))
        u, v, w, dw = v, new, w + new, dw + (n + 2) * new
    return w, dw / t


def _hypergeometric(A: np.ndarray, B: np.ndarray, C: np.ndarray, z: np.ndarray) -> np.ndarray:
    with np.errstate(all="ignore"):
        series_only = (z <= SERIES_END) | (C - A - B > 100)
        w, dw = _power_series(A, B, C, np.where(series_only, z, SERIES_END))
        at = np.full(len(z), SERIES_END)
        left = np.flatnonzero(~series_only & (z < 1))
        while len(left):
            way = z[left] - at[left]
            t = np.minimum((1.0 - at[left]) / 2, way)
            w[left], dw[left] = _taylor_step(A[left], B[left], C[left], at[left], t, w[left], dw[left])
            at[left] += t
            left = left[t < way]
    return w


def hyp2f1(A: Column, B: Column, C: Column, z: Column) -> Column:
    """Gauss hypergeometric function for 0 <= z < 1; null where an argument is.

    The series around 0 needs ever more terms as ``z`` nears 1.  Beyond 0.9 the
    value and slope there are therefore carried on by Taylor series of the
    function's differential equation, each half of the way that is left to 1: the
    terms grow with the logarithm of 1 / (1 - z) only.  Tasks sum the terms of
    many rows at once.
    """
    ship_package(SparkSession.active())

    @F.pandas_udf("double")
    def hypergeometric(a: pd.Series, b: pd.Series, c: pd.Series, at: pd.Series) -> pd.Series:
        return pd.Series(_hypergeometric(*[v.to_numpy(float) for v in (a, b, c, at)]))

    return F.when((A + B + C + z).isNotNull(), hypergeometric(A, B, C, z))


def expected_purchases(m: BgNbd, horizon, x="frequency", tx="recency", T="T") -> Column:
    """Conditional expected purchases in the next ``horizon`` days."""
    x, T = _c(x).cast("double"), _c(T).cast("double")
    h = horizon if isinstance(horizon, Column) else F.lit(float(horizon))
    c = F.lit(m.a + m.b - 1.0) + x
    z = h / (F.lit(m.alpha) + T + h)
    series = hyp2f1(F.lit(m.a + m.b - 1.0 - m.r), F.lit(m.a - 1.0), c, z)
    inner = F.lit(1.0) - F.pow(F.lit(1.0) - z, F.lit(m.a - 1.0)) * series
    y = c / F.lit(m.a - 1.0) * inner * p_alive(m, x, tx, T)
    return F.when(h <= 0, F.lit(0.0)).otherwise(y)


def conditional_spend(g: GammaGamma, x="frequency", mv="monetary_value") -> Column:
    """Posterior mean order value of a repeat customer."""
    x, mv = _c(x).cast("double"), _c(mv).cast("double")
    return F.lit(g.p) * (F.lit(g.v) + x * mv) / (F.lit(g.p) * x + F.lit(g.q - 1.0))


def expected_order_value(rfm: DataFrame, g: GammaGamma) -> DataFrame:
    """Add ``expected_avg_value``; one-time buyers get this input's repeaters' mean."""
    spend = conditional_spend(g)
    repeat = F.col("frequency") >= 1
    fallback = rfm.agg(F.avg(F.when(repeat, spend)).alias("_fallback"))
    out = with_scalars(rfm, fallback)
    return out.withColumn(
        "expected_avg_value", F.when(repeat, spend).otherwise(F.col("_fallback"))
    ).drop("_fallback")


def discounted_clv_expr(m: BgNbd, spend: Column, months: int = 6, monthly_rate: float = MONTHLY_DISCOUNT) -> Column:
    """Sum over months of spend x purchases in that month, discounted monthly."""
    upto = F.array(*[expected_purchases(m, DAYS_PER_MONTH * i) for i in range(1, months + 1)])

    def value(bought: Column) -> Column:
        total = F.lit(0.0)
        for i in range(months):
            new = bought[i] - (bought[i - 1] if i else F.lit(0.0))
            total = total + spend * new / F.lit((1.0 + monthly_rate) ** (i + 1))
        return total

    # Each month's purchases count in two differences; as a lambda's argument they are computed once.
    return F.transform(F.array(upto), value)[0]


def discounted_clv(rfm: DataFrame, m: BgNbd, g: GammaGamma, months: int = 6) -> DataFrame:
    """Discounted CLV with the same spend rule for everyone (repeaters' mean for x = 0)."""
    valued = expected_order_value(rfm, g)
    return valued.withColumn("predicted_clv", discounted_clv_expr(m, F.col("expected_avg_value"), months))


def score_probabilistic(rfm: DataFrame, m: BgNbd, g: GammaGamma, horizon: int = 180, months: int = 6) -> DataFrame:
    """Expected purchases, p_alive, expected order value and probabilistic CLV.

    Repeat buyers get the discounted CLV; one-time buyers get expected
    purchases times the fallback spend, undiscounted.
    """
    valued = expected_order_value(rfm, g).withColumns(
        {"predicted_purchases": expected_purchases(m, horizon), "p_alive": p_alive(m)}
    )
    clv = F.when(
        F.col("frequency") >= 1, discounted_clv_expr(m, F.col("expected_avg_value"), months)
    ).otherwise(F.col("predicted_purchases") * F.col("expected_avg_value"))
    return valued.withColumn("predicted_clv_probabilistic", clv)


# ---------------------------------------------------------------- fitting


def _bgnbd_loglik(cols: dict, params) -> tuple:
    """BG/NBD log-likelihood per row and its gradient (NumPy, inside tasks)."""
    from patronage.functions.special import np_digamma as dg
    from patronage.functions.special import np_log_gamma as lg

    r, al, a, b = params
    x, tx, T = cols["x"], cols["tx"], cols["T"]
    rx = r + x
    has = x > 0
    l1 = -rx * np.log(al + T)
    bx1 = np.where(has, b + x - 1.0, 1.0)
    l2 = np.where(has, np.log(a) - np.log(bx1) - rx * np.log(al + tx), -np.inf)
    lse = np.logaddexp(l1, l2)
    w1 = np.exp(l1 - lse)
    w2 = np.where(has, np.exp(l2 - lse), 0.0)
    ll = lg(rx) - lg(r) + r * np.log(al) + lg(a + b) + lg(b + x) - lg(b) - lg(a + b + x) + lse
    d_r = dg(rx) - dg(r) + np.log(al) - w1 * np.log(al + T) - w2 * np.log(al + tx)
    d_al = r / al - w1 * rx / (al + T) - w2 * rx / (al + tx)
    d_a = dg(a + b) - dg(a + b + x) + w2 / a
    d_b = dg(a + b) + dg(b + x) - dg(b) - dg(a + b + x) - w2 / bx1
    return ll, [d_r, d_al, d_a, d_b]


def _gg_loglik(cols: dict, params) -> tuple:
    """Gamma-Gamma log-likelihood per row and its gradient (NumPy, inside tasks)."""
    from patronage.functions.special import np_digamma as dg
    from patronage.functions.special import np_log_gamma as lg

    p, q, v = params
    x, m = cols["x"], cols["m"]
    px = p * x
    xm = x * m
    ll = lg(px + q) - lg(px) - lg(q) + q * np.log(v) + (px - 1) * np.log(m) + px * np.log(x) - (px + q) * np.log(xm + v)
    d_p = x * (dg(px + q) - dg(px) + np.log(m) + np.log(x) - np.log(xm + v))
    d_q = dg(px + q) - dg(q) + np.log(v) - np.log(xm + v)
    d_v = q / v - (px + q) / (xm + v)
    return ll, [d_p, d_q, d_v]


# Data sets fitted together are told apart by this column of their statistics.
SET = "_set"
Points = dict[int, list[np.ndarray]]


def _evaluate(stats: DataFrame, loglik, weight: str, points: Points) -> dict[int, list[tuple[float, np.ndarray]]]:
    """Mean log-likelihood and gradient of each data set at its own parameter points, in one job.

    Every task returns its partial sums; only those few numbers are
    collected.  The function shipped to the tasks is the same at every
    step, with the points as data, so nothing is recompiled per step.
    """
    import pyarrow as pa

    ship_package(stats.sparkSession)
    names = [c for c in stats.columns if c not in (weight, SET)]
    schema = pa.schema([("set", pa.int32()), ("s", pa.list_(pa.float64()))])

    def partial_sums(batches):
        sums = {}
        for batch in batches:
            cols = {n: batch.column(n).to_numpy(zero_copy_only=False).astype(float) for n in [*names, weight]}
            sets = batch.column(SET).to_numpy(zero_copy_only=False)
            for key in set(sets.tolist()) & points.keys():
                mine = {n: values[sets == key] for n, values in cols.items()}
                w = mine.pop(weight)
                found = []
                for params in points[key]:
                    with np.errstate(all="ignore"):
                        ll, grads = loglik(mine, params)
                    found += [float(np.sum(w * part)) for part in (ll, *grads)]
                sums[key] = sums.get(key, 0.0) + np.array([float(w.sum()), *found])
        if sums:
            yield pa.RecordBatch.from_pydict({"set": list(sums), "s": [s.tolist() for s in sums.values()]}, schema)

    totals: dict[int, np.ndarray] = {}
    for row in stats.mapInArrow(partial_sums, "set int, s array<double>").collect():
        totals[row["set"]] = totals.get(row["set"], 0.0) + np.array(row["s"])
    means = {key: (s[1:] / s[0]).reshape(len(points[key]), -1) for key, s in totals.items()}
    return {key: [(row[0], row[1:]) for row in rows] for key, rows in means.items()}


@dataclass
class FitReport:
    params: np.ndarray
    objective: float
    mean_log_likelihood: float
    iterations: int
    converged: bool


def _search(start: np.ndarray, penalizer: float, max_iter: int = 200):
    """BFGS over log-parameters, trying several step sizes at once.

    A generator: it yields the parameter points that it wants to know about, is
    sent the mean log-likelihood and gradient at each, and returns a FitReport.
    Many searches can so share one job per step.
    """

    def objective(results, params_list):
        vals = []
        for (ll, g), params in zip(results, params_list):
            f = -ll + penalizer * float(np.sum(params**2))
            grad_theta = (-g + 2 * penalizer * params) * params
            vals.append((f, grad_theta))
        return vals

    theta = np.log(start)
    params = np.exp(theta)
    f, g = objective((yield [params]), [params])[0]
    H = np.eye(len(theta))
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        d = -H @ g
        if not np.all(np.isfinite(d)) or g @ d >= 0:
            H = np.eye(len(theta))
            d = -g
        norm = np.max(np.abs(d))
        scale = min(1.0, 3.0 / norm) if norm > 0 else 1.0
        steps = [scale * s for s in (1.0, 0.5, 0.2, 0.05)]
        cands = [theta + s * d for s in steps]
        cparams = [np.exp(c) for c in cands]
        res = objective((yield cparams), cparams)
        best = None
        for s, c, (fc, gc) in zip(steps, cands, res):
            if np.isfinite(fc) and fc <= f + 1e-4 * s * (g @ d):
                best = (s, c, fc, gc)
                break
        if best is None:
            finite = [(fc, s, c, gc) for s, c, (fc, gc) in zip(steps, cands, res) if np.isfinite(fc)]
            if finite and min(finite, key=lambda t: t[0])[0] < f:
                fc, s, c, gc = min(finite, key=lambda t: t[0])
                best = (s, c, fc, gc)
            else:
                converged = np.max(np.abs(g)) < 1e-6
                if H is not None and not np.allclose(H, np.eye(len(theta))):
                    H = np.eye(len(theta))
                    continue
                break
        _, new_theta, f_new, g_new = best
        s_vec = new_theta - theta
        y_vec = g_new - g
        sy = s_vec @ y_vec
        if sy > 1e-12:
            rho = 1.0 / sy
            I = np.eye(len(theta))
            H = (I - rho * np.outer(s_vec, y_vec)) @ H @ (I - rho * np.outer(y_vec, s_vec)) + rho * np.outer(s_vec, s_vec)
        done = abs(f - f_new) <= 1e-13 * max(1.0, abs(f)) or np.max(np.abs(g_new)) < 1e-9
        theta, f, g = new_theta, f_new, g_new
        if done:
            converged = True
            break
    params = np.exp(theta)
    ll = -(f - penalizer * float(np.sum(params**2)))
    return FitReport(params, f, ll, it, converged)


# Distinct statistics rows per partition while fitting: each optimiser step
# is one job, so tiny tables should not be spread over many tasks.
ROWS_PER_FIT_PARTITION = 200_000


def _compact(counts: DataFrame) -> DataFrame:
    """Persist the sufficient statistics in as few partitions as their size needs."""
    n = counts.count()
    parts = max(1, min(counts.rdd.getNumPartitions(), -(-n // ROWS_PER_FIT_PARTITION)))
    return counts.coalesce(parts).persist()


def _best_of(stats: DataFrame, loglik, weight: str, sets: list[int], starts, penalizer: float) -> dict[int, FitReport]:
    """The best fit of each data set from any of the starts; all searches advance together, one job a step."""
    searches = {(key, i): _search(np.array(s, dtype=float), penalizer) for key in sets for i, s in enumerate(starts)}
    wanted = {name: next(search) for name, search in searches.items()}
    best: dict[int, FitReport] = {}
    while wanted:
        points: Points = {}
        for (key, _), asked in wanted.items():
            points.setdefault(key, []).extend(asked)
        answers = {key: iter(found) for key, found in _evaluate(stats, loglik, weight, points).items()}
        going = {}
        for (key, i), asked in wanted.items():
            try:
                going[key, i] = searches[key, i].send([next(answers[key]) for _ in asked])
            except StopIteration as end:
                report = end.value
                if np.isfinite(report.objective) and (key not in best or report.objective < best[key].objective):
                    best[key] = report
        wanted = going
    if best.keys() != set(sets):
        raise RuntimeError("likelihood fit failed from every start")
    return best


def fit_bgnbd_sets(rfm: DataFrame, key: str, penalizer: float = 0.001, starts=None) -> dict[int, tuple[BgNbd, float, FitReport]]:
    """:func:`fit_bgnbd` for each value of the integer column ``key``, all in the same jobs."""
    counts = rfm.groupBy(
        F.col(key).cast("int").alias(SET),
        F.col("frequency").cast("double").alias("x"),
        F.col("recency").cast("double").alias("tx"),
        F.col("T").cast("double").alias("T"),
    ).agg(F.count(F.lit(1)).cast("double").alias("w"))
    counts = _compact(counts)
    try:
        scale = {row[SET]: float(row["t"] or 1.0) or 1.0 for row in counts.groupBy(SET).agg(F.max("T").alias("t")).collect()}
        if not scale:
            raise ValueError("no customers to fit the purchase model")
        unit = F.create_map(*[F.lit(v) for pair in scale.items() for v in pair])[F.col(SET)]
        scaled = counts.select(SET, "x", (F.col("tx") / unit).alias("tx"), (F.col("T") / unit).alias("T"), "w")
        starts = starts or [(1.0, 1.0, 1.0, 1.0), (0.5, 0.2, 0.5, 2.0)]
        reports = _best_of(scaled, _bgnbd_loglik, "w", sorted(scale), starts, penalizer)
        fitted = {}
        for name, report in reports.items():
            r, al, a, b = report.params
            fitted[name] = BgNbd(float(r), float(al * scale[name]), float(a), float(b))
        in_days = _evaluate(counts, _bgnbd_loglik, "w", {n: [np.array([m.r, m.alpha, m.a, m.b])] for n, m in fitted.items()})
        return {name: (model, float(in_days[name][0][0]), reports[name]) for name, model in fitted.items()}
    finally:
        counts.unpersist()


def fit_bgnbd(rfm: DataFrame, penalizer: float = 0.001, starts=None) -> tuple[BgNbd, float, FitReport]:
    """Penalised maximum likelihood BG/NBD on all customers.

    Times are divided by max(T) for the fit (alpha rescaled afterwards).
    Returns the model, mean log-likelihood in days, and the fit report.
    """
    return fit_bgnbd_sets(rfm.withColumn(SET, F.lit(0)), SET, penalizer, starts)[0]


def fit_gamma_gamma_sets(
    rfm: DataFrame, key: str, penalizer: float = 0.001, starts=None
) -> dict[int, tuple[GammaGamma, int, float, FitReport]]:
    """:func:`fit_gamma_gamma` for each value of the integer column ``key``, all in the same jobs.

    Values without a repeat customer are left out.
    """
    repeat = rfm.where((F.col("frequency") >= 1) & (F.col("monetary_value") > 0))
    counts = repeat.groupBy(
        F.col(key).cast("int").alias(SET),
        F.col("frequency").cast("double").alias("x"),
        F.col("monetary_value").cast("double").alias("m"),
    ).agg(F.count(F.lit(1)).cast("double").alias("w"))
    counts = _compact(counts)
    try:
        customers = {row[SET]: int(row["n"]) for row in counts.groupBy(SET).agg(F.sum("w").alias("n")).collect()}
        starts = starts or [(1.0, 1.0, 1.0), (5.0, 2.0, 50.0)]
        reports = _best_of(counts, _gg_loglik, "w", sorted(customers), starts, penalizer)
        return {
            name: (GammaGamma(*map(float, report.params)), customers[name], report.mean_log_likelihood, report)
            for name, report in reports.items()
        }
    finally:
        counts.unpersist()


def fit_gamma_gamma(rfm: DataFrame, penalizer: float = 0.001, starts=None) -> tuple[GammaGamma, int, float, FitReport]:
    """Penalised maximum likelihood Gamma-Gamma on repeat customers (m > 0)."""
    fitted = fit_gamma_gamma_sets(rfm.withColumn(SET, F.lit(0)), SET, penalizer, starts)
    if not fitted:
        raise ValueError("no repeat customers to fit the spend model")
    return fitted[0]


# ---------------------------------------------------------------- checks


def decile_calibration(df: DataFrame, pred: str, actual: str, q: int = 10) -> DataFrame:
    """Right-closed quantile bins of ``pred``; mean predicted and actual per bin."""
    from patronage.functions.quantiles import exact_quantiles

    probs = [i / q for i in range(q + 1)]
    edges = exact_quantiles(df, pred, probs).select(F.array_distinct("q").alias("e"))
    joined = with_scalars(df, edges)
    inner = F.slice(F.col("e"), 2, F.greatest(F.size("e") - 2, F.lit(0)))
    # bin = number of inner edges strictly below the value (right-closed bins).
    binned = joined.withColumn(
        "bin", F.size(F.filter(inner, lambda e: e < F.col(pred).cast("double"))).cast("int")
    )
    return (
        binned.groupBy("bin")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.bround(F.avg(F.col(pred).cast("double")), 2).alias("mean_predicted"),
            F.bround(F.avg(F.col(actual).cast("double")), 2).alias("mean_actual"),
        )
        .orderBy("bin")
    )


def alive_summary(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    alive = F.col("p_alive") > threshold
    hf = F.col("holdout_frequency").cast("double")
    stats = df.agg(
        F.avg("p_alive").alias("mean_p_alive"),
        F.count_if(alive).cast("bigint").alias("alive_customers"),
        F.avg(F.when(alive, hf)).alias("alive_mean_holdout"),
        F.count_if(~alive).cast("bigint").alias("dead_customers"),
        F.avg(F.when(~alive, hf)).alias("dead_mean_holdout"),
    )
    mean, *others = stats.columns
    return with_scalars(stats, median(df, "p_alive", "median_p_alive")).select(mean, "median_p_alive", *others)


def independence_check(rfm: DataFrame, limit: float = 0.3) -> DataFrame:
    """Pearson correlation of frequency and spend among repeat buyers."""
    rep = rfm.where(F.col("frequency") >= 1).select(
        F.col("frequency").cast("double").alias("f"), F.col("monetary_value").cast("double").alias("m")
    )
    stats = rep.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("f", "m").alias("cov"),
        F.stddev_pop("f").alias("sf"),
        F.stddev_pop("m").alias("sm"),
    )
    corr = F.when(
        (F.col("n") >= 2) & (F.col("sf") > 0) & (F.col("sm") > 0),
        safe_div(F.col("cov"), F.col("sf") * F.col("sm")),
    )
    return stats.select(
        F.col("n").cast("bigint").alias("n_customers"),
        corr.alias("correlation"),
    ).withColumn(
        "status", F.when(F.abs(F.col("correlation")) > limit, "WARNING").otherwise("OK")
    )
