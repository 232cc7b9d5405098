"""Attribution rules that allocate a conversion's credit across the touches in its journey."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchledger.functions.aggregates import precise_sum


@dataclass(frozen=True)
class CreditRule:
    """Credit weights for a journey's first touch, each middle touch and last touch.

    Each weight is a SQL expression over `touch_count`, the journey length. Weights must sum to 1
    for any journey with two or more touches; a single touch always gets full credit. Because all
    middle touches have the same weight, totals can be computed from counts and running sums
    without enumerating the touches.
    """

    name: str
    first: str
    middle: str
    last: str

    @property
    def revenue_column(self) -> str:
        """The name of the report column for this rule's attributed revenue."""
        return f"{self.name}_revenue_usd"

    def share(self) -> Column:
        """Return the total credit for a group of touches whose size is in the `touches` column.

        The `opens` and `closes` flags indicate whether it includes the first and last touch.
        """
        return F.expr(f"""IF(touch_count = 1, 1D,
                   int(opens) * ({self.first}) + int(closes) * ({self.last})
                   + (touches - int(opens) - int(closes)) * ({self.middle}))""")

    def base(self) -> Column:
        """Return the base credit assigned to every touch in the journey."""
        return F.expr(f"IF(touch_count = 1, 1D, {self.middle})")

    def first_bonus(self) -> Column:
        """Return the first touch's additional credit over `base`."""
        return F.expr(f"IF(touch_count = 1, 0D, ({self.first}) - ({self.middle}))")

    def last_bonus(self) -> Column:
        """Return the last touch's additional credit over `base`."""
        return F.expr(f"IF(touch_count = 1, 0D, ({self.last}) - ({self.middle}))")


RULES = (
    CreditRule("first_touch", first="1D", middle="0D", last="0D"),
    CreditRule("last_touch", first="0D", middle="0D", last="1D"),
    CreditRule(
        "linear",
        first="1 / touch_count",
        middle="1 / touch_count",
        last="1 / touch_count",
    ),
    # First and last touch get 40% each and middle touches share 20%; two touches split 50/50.
    CreditRule(
        "position_based",
        first="IF(touch_count > 2, 0.4D, 0.5D)",
        middle="IF(touch_count > 2, 0.2D / (touch_count - 2), 0D)",
        last="IF(touch_count > 2, 0.4D, 0.5D)",
    ),
)
MODEL_NAMES = tuple(rule.name for rule in RULES)
REVENUE_COLUMNS = tuple(rule.revenue_column for rule in RULES)


def shares_by_model(rules: Sequence[CreditRule] = RULES) -> Column:
    """Return an expression that explodes into one (attribution_model, credit) row per rule."""
    shares = [
        F.struct(
            F.lit(rule.name).alias("attribution_model"), rule.share().alias("credit")
        )
        for rule in rules
    ]
    return F.inline(F.array(*shares))


def revenue_by_model() -> list[Column]:
    """Return aggregates that pivot credit rows into one revenue column per model (0 if absent)."""
    model = F.col("attribution_model")
    revenue = F.col("attributed_revenue_usd")
    return [
        precise_sum(F.when(model == rule.name, revenue).otherwise(0.0)).alias(
            rule.revenue_column
        )
        for rule in RULES
    ]
