"""Ellipsoidal (WGS-84) distance computed with native Spark expressions.

Vincenty's inverse formula (Vincenty, 1975) is iterated on the longitude
difference on the auxiliary sphere until it changes by less than 1e-12 rad.
The loop is a Spark ``aggregate`` over a fixed array of steps, so it runs in
the JVM with no Python per row. Each iteration is split into small phases that
read only fields of the accumulator, which keeps the expression tree linear in
size; a converged state is carried unchanged. Pairs for which the iteration
does not settle (nearly antipodal points) give null.

The loop is meant for tables of distinct stop pairs (bounded by the network),
not for every call of a timetable: join the result back by pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: WGS-84 semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

MAX_ITERATIONS = 200
_QUICK_ITERATIONS = 10
TOLERANCE = 1e-12
_PHASES = 3

_FIELDS = ("lam", "sin_sigma", "cos_sigma", "sigma", "cos2_alpha", "cos_2sm", "done")


def with_geodesic_km(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                     out: str = "distance_km") -> DataFrame:
    """Add column ``out``: distance in km between two points given in degrees.

    Null when any coordinate is null or the iteration does not converge;
    0 for identical points.
    """
    f = WGS84_F
    tmp = "__geo"
    staged = df.withColumn(tmp, F.struct(
        (F.radians(F.col(lon2)) - F.radians(F.col(lon1))).alias("big_l"),
        F.atan((1 - f) * F.tan(F.radians(F.col(lat1)))).alias("u1"),
        F.atan((1 - f) * F.tan(F.radians(F.col(lat2)))).alias("u2")))
    staged = staged.withColumn(tmp, F.struct(
        F.col(f"{tmp}.big_l").alias("big_l"),
        F.sin(f"{tmp}.u1").alias("su1"), F.cos(f"{tmp}.u1").alias("cu1"),
        F.sin(f"{tmp}.u2").alias("su2"), F.cos(f"{tmp}.u2").alias("cu2")))
    g = F.col(tmp)
    big_l, su1, cu1, su2, cu2 = g["big_l"], g["su1"], g["cu1"], g["su2"], g["cu2"]

    def pack(acc, **changes):
        return F.struct(*[changes.get(k, acc[k]).alias(k) for k in _FIELDS])

    def step(acc, i):
        phase = F.pmod(i, F.lit(_PHASES))
        lam = acc["lam"]
        # Phase 0: angular separation on the auxiliary sphere.
        sin_sigma = F.sqrt((cu2 * F.sin(lam)) ** 2
                           + (cu1 * su2 - su1 * cu2 * F.cos(lam)) ** 2)
        cos_sigma = su1 * su2 + cu1 * cu2 * F.cos(lam)
        phase0 = pack(acc, sin_sigma=sin_sigma, cos_sigma=cos_sigma,
                      sigma=F.atan2(sin_sigma, cos_sigma))
        # Phase 1: azimuth of the geodesic at the equator.
        sin_alpha = F.when(acc["sin_sigma"] == 0, F.lit(0.0)).otherwise(
            cu1 * cu2 * F.sin(lam) / acc["sin_sigma"])
        cos2_alpha = 1 - sin_alpha * sin_alpha
        # On an equatorial line cos^2(alpha) is 0 and the midpoint term is taken as 0.
        cos_2sm = F.when(cos2_alpha == 0, F.lit(0.0)).otherwise(
            acc["cos_sigma"] - 2 * su1 * su2 / cos2_alpha)
        phase1 = pack(acc, cos2_alpha=cos2_alpha, cos_2sm=cos_2sm)
        # Phase 2: next longitude difference and the convergence test.
        c2a, c2m = acc["cos2_alpha"], acc["cos_2sm"]
        c = F.lit(f / 16) * c2a * (4 + f * (4 - 3 * c2a))
        sin_alpha_now = F.when(acc["sin_sigma"] == 0, F.lit(0.0)).otherwise(
            cu1 * cu2 * F.sin(lam) / acc["sin_sigma"])
        new_lam = big_l + (1 - c) * f * sin_alpha_now * (
            acc["sigma"] + c * acc["sin_sigma"] * (c2m + c * acc["cos_sigma"] * (-1 + 2 * c2m * c2m)))
        coincident = acc["sin_sigma"] == 0
        phase2 = pack(acc, lam=F.when(coincident, lam).otherwise(new_lam),
                      done=coincident | (F.abs(new_lam - lam) < TOLERANCE))
        return (F.when(acc["done"], acc).when(phase == 0, phase0)
                .when(phase == 1, phase1).otherwise(phase2))

    zero = F.lit(0.0)
    start = F.struct(big_l.alias("lam"), zero.alias("sin_sigma"), zero.alias("cos_sigma"),
                     zero.alias("sigma"), zero.alias("cos2_alpha"), zero.alias("cos_2sm"),
                     F.lit(False).alias("done"))
    # Most pairs settle within a few iterations: run a short loop for every
    # pair, and the long one only for pairs that have not settled (the CASE
    # branch is evaluated only when taken).
    first = F.sequence(F.lit(0), F.lit(_QUICK_ITERATIONS * _PHASES - 1))
    rest = F.sequence(F.lit(_QUICK_ITERATIONS * _PHASES), F.lit(MAX_ITERATIONS * _PHASES - 1))
    staged = staged.withColumn(tmp + "q", F.aggregate(first, start, step))
    quick = F.col(tmp + "q")
    staged = staged.withColumn(tmp, F.when(quick["done"], quick)
                               .otherwise(F.aggregate(rest, quick, step))).drop(tmp + "q")
    s = F.col(tmp)
    u_sq = s["cos2_alpha"] * ((WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2)
    staged = staged.withColumn(tmp, F.struct(
        s["done"].alias("done"), s["sin_sigma"].alias("sin_sigma"),
        s["cos_sigma"].alias("cos_sigma"), s["sigma"].alias("sigma"),
        s["cos_2sm"].alias("cos_2sm"),
        (1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))).alias("big_a"),
        (u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))).alias("big_b")))
    s = F.col(tmp)
    b, c2m, ss, cs = s["big_b"], s["cos_2sm"], s["sin_sigma"], s["cos_sigma"]
    delta_sigma = b * ss * (c2m + b / 4 * (
        cs * (-1 + 2 * c2m * c2m) - b / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    km = WGS84_B * s["big_a"] * (s["sigma"] - delta_sigma) / 1000.0
    known = (F.col(lat1).isNotNull() & F.col(lon1).isNotNull()
             & F.col(lat2).isNotNull() & F.col(lon2).isNotNull())
    return staged.withColumn(out, F.when(known & s["done"], F.when(ss == 0, zero).otherwise(km))
                             ).drop(tmp)
