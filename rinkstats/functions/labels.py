"""Provider-specific feed labels used by loads and reports."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Labels:
    """A provider's label values. Matching is exact, and goal types are lowercase."""

    power_play: tuple[str, ...] = ("powerplay",)
    short_handed: tuple[str, ...] = ("short handed",)
    regulation: tuple[str, ...] = ("REG",)
    shootout: tuple[str, ...] = ("SHO",)

    def strength_flags(self) -> dict[str, Column]:
        """Return the ``power_play`` and ``short_handed`` flags derived from ``goal_type``."""
        goal_type = col("goal_type")
        return {
            "power_play": goal_type.isin(*self.power_play),
            "short_handed": goal_type.isin(*self.short_handed),
        }


DEFAULT_LABELS = Labels()
