"""Exact monetary arithmetic. Casts to two decimal places round half away from zero."""

from decimal import Decimal

PRICE = "decimal(10,2)"
AMOUNT = "decimal(18,2)"


def to_price(raw_price: str) -> str:
    """Round a raw price to cents using its shortest decimal form (1.005 becomes 1.01). Null on NaN or overflow."""
    return f"try_cast({raw_price} AS {PRICE})"


def to_amount(value: str) -> str:
    """Cast a decimal to an amount rounded to cents. Overflow raises, since a silent null would lose revenue."""
    return f"cast({value} AS {AMOUNT})"


def total(amount: str, where: str | None = None) -> str:
    """Sum an amount, optionally filtered by ``where``. Returns 0 if no rows match."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return to_amount(f"coalesce(sum({amount}){filter_clause}, 0)")


def per(amount: str, count: str) -> str:
    """Divide an amount by a count and round to cents. Returns null if the count is 0."""
    return to_amount(f"try_divide({to_amount(amount)}, {count})")


def scale_amount(amount: str, numerator: str, denominator: str) -> str:
    """Scale a non-negative amount by a ratio of counts, rounded to cents. Integer division avoids precision loss."""
    return to_amount(
        f"(200 * {amount} * {numerator} + {denominator}) DIV (2 * {denominator}) * 0.01"
    )


def mean_price(price: str) -> str:
    """Compute the mean price rounded to cents. ``avg`` rounds to six places first, so it can be off by a cent."""
    return f"cast({per(f'sum({price})', f'count({price})')} AS {PRICE})"


def percent_gap(price: str, base_price: str) -> str:
    """Compute the percentage by which ``price`` exceeds ``base_price``, rounded to two decimal places."""
    return to_amount(f"100 * ({price} - {base_price}) / {base_price}")


def safe_ratio(numerator: str, denominator: str) -> str:
    """Divide two values as doubles. Returns null if ``denominator`` is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"


def amount_bucket(amount: str) -> str:
    """Return an amount's bucket index. Each bucket spans 1,000 reais, or at most 100,000 distinct amounts."""
    return f"floor(double({amount}) / 1000)"


def to_cents(price: str) -> str:
    """Convert a price to a whole number of cents, represented exactly as a double."""
    return f"rint(double({price}) * 100)"


def outlier_limit(price: str, num_stddevs: Decimal) -> str:
    """Compute the mean price plus ``num_stddevs`` sample standard deviations. Null for fewer than two prices.

    The aggregation uses whole cents so that floating-point error cannot turn identical prices into outliers.
    """
    return f"(avg({to_cents(price)}) + {num_stddevs} * stddev_samp({to_cents(price)})) / 100"
