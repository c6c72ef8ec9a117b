"""Statistical SQL expressions. Undefined results are null, never NaN or an error."""

# Student's t uses the exact series up to this many degrees of freedom. Above that, a normal
# approximation is equally accurate (to 1e-12) and its cost is independent of the sample size.
_MAX_SERIES_DOF = 1000
_NORMAL_TERMS = 120
_NORMAL_RANGE = 8


def percent(part: str, total: str) -> str:
    """Return ``part`` as an unrounded percentage of ``total``."""
    return f"try_divide(100D * {part}, {total})"


def correlation(sum_xy: str, sum_xx: str, sum_yy: str) -> str:
    """Compute Pearson's r from the centred sums of cross products and squares."""
    ratio = f"({sum_xy}) / sqrt(({sum_xx}) * ({sum_yy}))"
    is_defined = f"{sum_xx} > 0 AND {sum_yy} > 0"
    return f"CASE WHEN {is_defined} THEN greatest(-1D, least(1D, {ratio})) END"


def correlation_p_value(r: str, n: str) -> str:
    """Compute the two-sided Student's t-test p-value for a correlation ``r`` over ``n`` pairs."""
    dof = f"({n} - 2)"
    return f"""
        CASE WHEN {r} IS NULL OR {dof} < 1 THEN NULL
             WHEN abs({r}) = 1 THEN 0D
             WHEN {dof} <= {_MAX_SERIES_DOF} THEN greatest(0D, 1 - {_t_central_probability(r, dof)})
             ELSE greatest(0D, 1 - {_normal_central_probability(_normal_deviate(r, dof))}) END"""


def _t_central_probability(r: str, dof: str) -> str:
    """Compute P(|T| < t) using the finite series in Abramowitz and Stegun, 26.7.3 and 26.7.4."""
    parity = f"({dof} % 2)"
    cos_sq = f"(1 - {r} * {r})"
    series = _sum_series(
        f"{cos_sq} * (2 * k - 1 + {parity}) / (2 * k + {parity})", f"{dof} DIV 2"
    )
    return f"""
        CASE WHEN {dof} = 1 THEN 2 / pi() * asin(abs({r}))
             WHEN {parity} = 1 THEN 2 / pi() * (asin(abs({r})) + abs({r}) * sqrt({cos_sq}) * {series})
             ELSE abs({r}) * {series} END"""


def _normal_deviate(r: str, dof: str) -> str:
    """Compute the z-score with the same tail probability as t (Hill, CACM algorithm 395, 1970)."""
    a = f"({dof} - 0.5D)"
    b = f"(48 * {a} * {a})"
    y = f"(-{a} * log1p(-{r} * {r}))"
    return f"(sqrt({y}) * (1 + ({y} + 3) / {b}))"


def _normal_central_probability(z: str) -> str:
    """Compute P(|Z| < z) using Abramowitz and Stegun, 26.2.11."""
    series = _sum_series(f"pow({z}, 2) / (2 * k + 1)", str(_NORMAL_TERMS))
    probability = f"sqrt(2 / pi()) * exp(-pow({z}, 2) / 2) * {z} * {series}"
    return f"CASE WHEN {z} > {_NORMAL_RANGE} THEN 1D ELSE {probability} END"


def _sum_series(ratio: str, num_terms: str) -> str:
    """Sum a series that starts at 1 and whose term ``k`` is ``ratio`` times the previous term."""
    return (
        f"aggregate(sequence({num_terms}, 1, -1), 0D, (tail, k) -> 1 + tail * {ratio})"
    )
