"""Time ranges and dataset options.

Time is measured in *slots*: whole UTC hours since 1970-01-01 00:00. A slot is a plain
integer, so time series arithmetic never depends on a time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

HOURS_PER_DAY = 24
TRAIN = "train"
EVAL = "eval"
SPLITS = (TRAIN, EVAL)

# Number of extra areas that models are sized for, beyond the vocabulary size.
SPARE_AREAS = 2

_EPOCH = datetime(1970, 1, 1)


def to_naive_utc(timestamp: date | datetime) -> datetime:
    """Convert ``timestamp`` to a naive UTC datetime. A date is treated as midnight."""
    if not isinstance(timestamp, datetime):
        return datetime.combine(timestamp, time.min)
    if timestamp.tzinfo is not None:
        return timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return timestamp


def datetime_to_slot(timestamp: date | datetime) -> int:
    """Return the slot that contains ``timestamp``."""
    return (to_naive_utc(timestamp) - _EPOCH) // timedelta(hours=1)


def slot_to_datetime(slot: int) -> datetime:
    """Return the start of ``slot`` as a naive UTC datetime."""
    return _EPOCH + timedelta(hours=slot)


@dataclass(frozen=True)
class HourRange:
    """The half-open range of slots ``[first, end)``."""

    first: int
    end: int

    def __post_init__(self) -> None:
        if self.first >= self.end:
            raise ValueError(
                f"empty time range: {slot_to_datetime(self.first)} to {slot_to_datetime(self.end)}"
            )

    def __len__(self) -> int:
        return self.end - self.first

    @classmethod
    def between(cls, start: date | datetime, end: date | datetime) -> HourRange:
        return cls(datetime_to_slot(start), datetime_to_slot(end))

    def onwards(self) -> HourRange:
        """Return an open-ended range with the same start."""
        return HourRange(self.first, datetime_to_slot(date.max))

    def widened(self, before: int = 0, after: int = 0) -> HourRange:
        return HourRange(self.first - before, self.end + after)


@dataclass(frozen=True)
class DatasetSpec:
    """Train/eval split and windowing options for a dataset.

    Training covers ``[start, split)`` and the hold-out covers ``[split, end)``. The three flags
    default to the conventions that the stored models were trained with; each can be overridden
    independently.

    Attributes:
        window: hours of history in each model input.
        pad_end_day: pad each zero-filled split with a day of zeros for its end date.
        drop_last: never use the last hour of a series as a target.
        stats_include_empty: fit the normalization statistics on all training hours, not only those
            with events.
    """

    start: date
    split: date
    end: date
    window: int = 24
    pad_end_day: bool = True
    drop_last: bool = True
    stats_include_empty: bool = False

    def __post_init__(self) -> None:
        if not self.start < self.split < self.end:
            raise ValueError(
                f"dates must satisfy start < split < end, got {self.start}, {self.split}, {self.end}"
            )
        if self.window < 1:
            raise ValueError(f"window size must be at least 1, got {self.window}")

    @property
    def padding(self) -> int:
        """Number of hours of zero padding appended to each zero-filled split."""
        return HOURS_PER_DAY if self.pad_end_day else 0

    def hours(self, *splits: str) -> HourRange:
        """Return the hour range spanning the given splits, or both splits if none are given."""
        bounds = {TRAIN: (self.start, self.split), EVAL: (self.split, self.end)}
        dates = [day for split in splits or SPLITS for day in bounds[split]]
        return HourRange.between(min(dates), max(dates))


DEFAULT_SPEC = DatasetSpec(
    start=date(2019, 4, 1), split=date(2019, 4, 20), end=date(2019, 4, 30)
)
