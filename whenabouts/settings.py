"""Dating algorithm parameters and input format constants."""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from fractions import Fraction

Percent = int | float | Fraction

# Month names matched by the date patterns by default. April, October and Oct are intentionally
# omitted: existing results were produced without them, and adding them changes some periods.
DEFAULT_MONTHS = tuple(
    "January February March May June July August September November December "
    "Jan Feb Mar Apr Jun Jul Aug Sep Nov Dec".split()
)
ALL_MONTHS = (*DEFAULT_MONTHS, "April", "October", "Oct")

# Scores are integers in units of 1 / lcm(1..radius + 1). Up to this radius they fit in a BIGINT.
MAX_RADIUS = 20


def exact_ratio(percent: Percent) -> Fraction:
    """Convert a percentage to an exact ratio. Floats are parsed from their decimal string representation."""
    if not isinstance(percent, Percent) or not 0 <= percent < math.inf:
        raise ValueError(f"a ratio must be a percentage from 0 up, not {percent!r}")
    ratio = Fraction(str(percent)) / 100
    if max(ratio.numerator, ratio.denominator) >= 10**24:
        raise ValueError(f"{percent!r} has too many digits to be compared exactly")
    return ratio


@dataclass(frozen=True)
class Settings:
    """Job configuration, covering every setting that affects results.

    Attributes:
        title_marker: Literal text that starts an article. The title follows it on the same line.
        filler_marker: Literal text that ends most articles and carries no meaning.
        resource_prefix: URI prefix before the page name in the subject of a triple.
        date_predicate: Predicate of the ground-truth date triples, including angle brackets.
        bc_ratio_pct: An article is classified as BC when its BC mentions reach this percentage of
            its non-BC mentions. May be fractional, and is compared exactly.
        radius: Number of years on either side that a mention contributes to. Also the half-width
            of a period.
        months: Month names that the date patterns recognise.
        max_shards: Jobs reject a dump (table or text files) with more shards than this. Each shard
            is a directory in every store, and shard names are held in memory. Does not affect results.
    """

    title_marker: str = "$$$===dump===$$$===Title===$$$"
    filler_marker: str = "$$$===dump===$$$===dump===$$$"
    resource_prefix: str = "http://kb.example/resource/"
    date_predicate: str = "<http://kb.example/ontology/date>"
    bc_ratio_pct: Percent = 20
    radius: int = 5
    months: tuple[str, ...] = DEFAULT_MONTHS
    max_shards: int = field(default=10_000, repr=False)

    def __post_init__(self) -> None:
        if not self.title_marker or not self.filler_marker:
            raise ValueError("the title and filler markers must not be empty")
        exact_ratio(self.bc_ratio_pct)
        if not 0 <= self.radius <= MAX_RADIUS:
            raise ValueError(
                f"radius must lie between 0 and {MAX_RADIUS}, not {self.radius!r}"
            )
        if not isinstance(self.months, tuple) or not self.months:
            raise ValueError("months must be a tuple with at least one name")
        if not all(month.isalpha() and month.istitle() for month in self.months):
            raise ValueError(
                f"month names must be capitalised words, not {self.months!r}"
            )


DEFAULTS = Settings()
