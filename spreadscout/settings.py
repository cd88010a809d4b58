"""The business parameters of the jobs."""

import json
from dataclasses import asdict, dataclass, fields
from datetime import date, datetime
from typing import Self

# The leaders' returns are broadcast as one matrix, so the number of leaders is capped.
MAX_LEADERS = 1000


@dataclass(frozen=True)
class Fees:
    """Trading costs as fractions of the price: a broker fee on both legs and a tax on sales."""

    broker: float = 0.026
    tax: float = 0.012

    @property
    def buy_factor(self) -> float:
        """The price multiplier for a buyer's total cost, including the broker fee."""
        return 1 + self.broker

    @property
    def sell_factor(self) -> float:
        """The price multiplier for a seller's proceeds, net of the broker fee and tax."""
        return 1 - self.broker - self.tax


@dataclass(frozen=True)
class Settings:
    """Parameters of one run. No job reads the system clock, so every run is reproducible.

    Attributes:
        now: The reference time for windows and ages, in timezone-naive UTC.
        station_id: The home station, where the account places its orders.
        region_id: The home region, whose history is stored in the warehouse.
        fees: Broker fee and sales tax.
        top_n: Number of items in each top-N list.
        n_leaders: Number of most traded items that every item is correlated with.
        book_days: Turnover window for selecting the items whose order books are stored.
        score_days: Turnover window for selecting the items to score.
        gap_days: Window for comparing prices across regions.
        horizons: Window lengths, in days, of the liquidity averages.
        min_turnover: Weekly turnover threshold for the turnover watchlist.
        turnover_statistic: Whether `min_turnover` applies to the weekly "sum" or daily "mean".
        budget: Amount to allocate across the items with the highest return.
        item_id: The item shown in single-item reports.
        new_files_only: Whether `load_orders` and `sync_ledger` skip files that they, or
            their streaming versions, have already ingested.
    """

    now: datetime = datetime(2024, 1, 31, 12)
    station_id: int = 60004588
    region_id: int = 10000030
    fees: Fees = Fees()
    top_n: int = 100
    n_leaders: int = 100
    book_days: int = 30
    score_days: int = 14
    gap_days: int = 30
    horizons: tuple[int, ...] = (1, 7, 14, 30)
    min_turnover: float = 1e9
    turnover_statistic: str = "sum"
    budget: float = 5e9
    item_id: int = 500000
    new_files_only: bool = False

    def __post_init__(self) -> None:
        if self.now.tzinfo is not None:
            raise ValueError("now must be a UTC time without a zone")
        if self.top_n < 1:
            raise ValueError("top_n must be at least 1")
        if not 1 <= self.n_leaders <= MAX_LEADERS:
            raise ValueError(f"n_leaders must be between 1 and {MAX_LEADERS}")

    @property
    def today(self) -> date:
        """The calendar date of `now`."""
        return self.now.date()

    def to_json(self) -> str:
        """Serialize the settings to JSON so they can be stored with a run."""
        return json.dumps(asdict(self), default=datetime.isoformat)

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize settings produced by `to_json`."""
        values = json.loads(text)
        values["now"] = datetime.fromisoformat(values["now"])
        values["fees"] = Fees(**values["fees"])
        values["horizons"] = tuple(values["horizons"])
        return cls(**values)

    def require_same(self, original: Self) -> None:
        """Raise ValueError if these settings differ from the ones the run was started with."""
        current = Settings.from_json(self.to_json())
        changed = [
            f"{field.name}={getattr(original, field.name)}"
            for field in fields(self)
            if getattr(current, field.name) != getattr(original, field.name)
        ]
        if changed:
            raise ValueError(
                f"This was started with {', '.join(changed)}, and must resume so"
            )


DEFAULTS = Settings()
