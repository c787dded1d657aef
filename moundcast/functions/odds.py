"""Column functions for American odds: ``-150`` stakes 150 to win 100, and ``+130`` stakes 100 to win 130."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_price(text: Column) -> Column:
    """Parse a price string as a double. Placeholders such as ``-``, ``EVEN`` or ``NaN`` become null."""
    return F.when(text.rlike(r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"), text.try_cast("double"))


def is_valid_price(price: Column) -> Column:
    """Check that the price is valid. American odds are undefined strictly between -100 and +100."""
    return F.abs(price) >= 100


def implied_probability(price: Column) -> Column:
    """Return the break-even probability of a bet at ``price``, or a neutral 0.5 if the price is null."""
    return (
        F.when(price < 0, -price / (100 - price))
        .when(price >= 0, 100 / (price + 100))
        .otherwise(0.5)
    )


def remove_margin(side_probability: Column, opposite_probability: Column) -> Column:
    """Normalize one side's implied probability so that both sides sum to 1."""
    return F.try_divide(side_probability, side_probability + opposite_probability)


def payout(price: Column) -> Column:
    """Return the net winnings of a successful one-unit bet."""
    return F.when(price > 0, price / 100).otherwise(F.try_divide(F.lit(100.0), -price))


def bet_profit(price: Column, margin: Column) -> Column:
    """Return the profit on a one-unit bet: a positive margin wins, a negative one loses and zero is a push."""
    return F.when(margin > 0, payout(price)).when(margin < 0, -1.0).otherwise(0.0)


def fair_price(probability: Column) -> Column:
    """Convert a probability strictly between 0 and 1 to no-vig American odds. Exactly 0 or 1 gives null."""
    favorite_price = -100 * F.try_divide(probability, 1 - probability)
    return F.when(probability > 0.5, favorite_price).otherwise(
        100 * F.try_divide(1 - probability, probability)
    )
