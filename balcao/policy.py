"""Business thresholds used to build the tables."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date
from decimal import Decimal
from typing import Self

# Last date covered by the full exports. Jobs take it as a parameter and never read the system clock.
EXPORT_DATE = date(2026, 1, 11)


@dataclass(frozen=True)
class Policy:
    """Configurable business thresholds. Amounts are in Brazilian reais (BRL)."""

    premium_above: Decimal = Decimal(1000)
    medium_above: Decimal = Decimal(500)
    vip_from: Decimal = Decimal(22000)
    top_tier_from: Decimal = Decimal(17000)
    outlier_sigmas: Decimal = Decimal(3)
    low_quote_ratio: Decimal = Decimal("0.60")

    def __post_init__(self) -> None:
        if self.medium_above > self.premium_above:
            raise ValueError("medium_above must not exceed premium_above")
        if self.top_tier_from > self.vip_from:
            raise ValueError("top_tier_from must not exceed vip_from")

    def to_text(self) -> dict[str, str]:
        """Serialize the thresholds for storage with the tables. Equal values produce identical strings."""
        return {
            name: f"{Decimal(str(value)).normalize():f}"
            for name, value in asdict(self).items()
        }

    def to_words(self) -> dict[str, str]:
        """Format the thresholds for use in column comments."""
        return {
            **self.to_text(),
            "low_quote_percent": f"{(100 * Decimal(str(self.low_quote_ratio))).normalize():f}",
        }

    @classmethod
    def from_text(cls, thresholds: Mapping[str, str]) -> Self:
        """Build a policy from serialized thresholds, using defaults for any that are missing."""
        return cls(**{name: Decimal(value) for name, value in thresholds.items()})


DEFAULT_POLICY = Policy()
