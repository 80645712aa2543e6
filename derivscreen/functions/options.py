"""Option pricing as Spark column expressions, without interest or dividends."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rational approximation of the normal distribution (Hart 1968), good to about 15 digits: numerator and
# denominator by falling power up to NEAR_TAIL, a continued fraction beyond.
NORMAL_NUMERATOR = [
    3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
    112.079291497871, 221.213596169931, 220.206867912376,
]
NORMAL_DENOMINATOR = [
    8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
]
NEAR_TAIL = 7.07106781186547
ROOT_TWO_PI = 2.5066282746310002

# The widest deviation that is searched: beyond it a double cannot tell the price from its upper bound.
MAX_DEVIATION = 40.0
# Steps come in blocks: a row that is done skips the blocks left.
STEP_BLOCKS, BLOCK_STEPS = 10, 10
# A step cubes the relative error: after one this small, the next would only move the last digits.
LAST_STEP = 1e-6


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _polynomial(x: Column, factors: list[float]) -> Column:
    total = F.lit(factors[0])
    for factor in factors[1:]:
        total = total * x + F.lit(factor)
    return total


def normal_cdf(x: Column) -> Column:
    """Share of a standard normal distribution at or below ``x``."""

    def upper_tail(z: Column) -> Column:
        density = F.exp(-z * z / 2)
        near = density * _polynomial(z, NORMAL_NUMERATOR) / _polynomial(z, NORMAL_DENOMINATOR)
        fraction = z + 0.65
        for k in (4, 3, 2, 1):
            fraction = z + F.lit(float(k)) / fraction
        return F.when(z < NEAR_TAIL, near).otherwise(density / fraction / ROOT_TWO_PI)

    return _let(x, lambda v: _let(upper_tail(F.abs(v)), lambda tail: F.when(v > 0, 1 - tail).otherwise(tail)))


def out_of_the_money_price(low: Column, high: Column, deviation: Column) -> Column:
    """Price of the option without intrinsic value between a price and a strike, ``low`` and ``high`` by size.

    ``deviation`` is the yearly volatility times the root of the years left.
    """
    return _let(
        F.log(low / high) / deviation + deviation / 2,
        lambda d: low * normal_cdf(d) - high * normal_cdf(d - deviation),
    )


def implied_volatility(price: Column, underlying: Column, strike: Column, years: Column, is_call: Column) -> Column:
    """The yearly volatility at which a European option is worth ``price``.

    What the price holds beyond its intrinsic value is the price of the
    option's out-of-the-money twin, which is solved for by Halley steps (Newton
    steps corrected for the curve's bend) from the point of inflection. A step
    that leaves the known bounds is replaced by halving them. The caller keeps
    prices strictly between their bounds.
    """
    intrinsic = F.greatest(F.when(is_call, underlying - strike).otherwise(strike - underlying), F.lit(0.0))

    def solve(given: Column) -> Column:
        low, high, target = given["low"], given["high"], given["target"]

        def state(below: Column, above: Column, at: Column, done: Column) -> Column:
            return F.struct(below.alias("below"), above.alias("above"), at.alias("at"), done.alias("done"))

        def step(now: Column, _: Column) -> Column:
            at = now["at"]

            def narrowed(excess: Column) -> Column:
                below = F.when(excess < 0, at).otherwise(now["below"])
                above = F.when(excess < 0, now["above"]).otherwise(at)

                def halley(d: Column) -> Column:
                    slope = low * F.exp(-d * d / 2) / ROOT_TWO_PI
                    # Where the slope vanishes there is no step, and the bounds are halved.
                    return _let(F.try_divide(excess, slope), lambda newton: at - newton / (1 - bend(newton, d)))

                def bend(newton: Column, d: Column) -> Column:
                    return F.greatest(F.lit(-1.0), F.least(F.lit(0.5), newton * d * (d - at) / at / 2))

                def moved(ends: Column) -> Column:
                    inside = (ends["next"] >= ends["below"]) & (ends["next"] <= ends["above"])
                    to = F.when(inside, ends["next"]).otherwise((ends["below"] + ends["above"]) / 2)
                    last = at * F.when(inside, LAST_STEP).otherwise(1e-15)
                    return _let(to, lambda new: state(ends["below"], ends["above"], new, F.abs(new - at) <= last))

                following = _let(F.log(low / high) / at + at / 2, halley)
                return _let(F.struct(below.alias("below"), above.alias("above"), following.alias("next")), moved)

            return F.when(now["done"], now).otherwise(
                _let(out_of_the_money_price(low, high, at) - target, narrowed)
            )

        inflection = F.greatest(F.sqrt(2 * F.log(high / low)), F.lit(0.1))
        first = state(F.lit(0.0), F.lit(MAX_DEVIATION), inflection, F.lit(False))

        def block(now: Column, _: Column) -> Column:
            return F.when(now["done"], now).otherwise(F.aggregate(F.sequence(F.lit(1), F.lit(BLOCK_STEPS)), now, step))

        return F.aggregate(F.sequence(F.lit(1), F.lit(STEP_BLOCKS)), first, block)["at"]

    given = F.struct(
        F.least(underlying, strike).alias("low"),
        F.greatest(underlying, strike).alias("high"),
        (price - intrinsic).alias("target"),
    )
    return _let(given, solve) / F.sqrt(years)
