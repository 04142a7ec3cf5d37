"""Immutable receiver and sender configuration. Each ``with_`` method returns a copy."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from enum import Enum
from typing import Self

from quayside.errors import InvalidConfiguration
from quayside.functions.attributes import INAME, TID


class Topics(Enum):
    ALL = "all"


@dataclass(frozen=True)
class Receiver:
    """Base receiver configuration shared by both bus types.

    With ``from_max``, a new consumer group starts from the latest offset, or from the offset at
    ``joined_at`` if given. ``fetch_bytes`` limits the stored log bytes read per fetch; the default
    scales with cluster size.
    """

    group: str
    topic: str | Sequence[str] | Topics
    from_max: bool = True
    joined_at: datetime | None = None
    fetch_bytes: int | None = None

    def __post_init__(self) -> None:
        if self.group is None or self.topic is None or self.topics == []:
            raise InvalidConfiguration("a receiver needs a group and a topic")
        if self.fetch_bytes is not None and self.fetch_bytes < 1:
            raise InvalidConfiguration("fetch_bytes must be positive")

    @property
    def topics(self) -> list[str] | None:
        """The topics to read, or None for all."""
        if self.topic is Topics.ALL:
            return None
        return [self.topic] if isinstance(self.topic, str) else sorted(set(self.topic))


@dataclass(frozen=True)
class AttributeReceiver(Receiver):
    """Receiver configuration for a bus with message attributes.

    Supports at most one filter and one included attribute. Setting either again replaces it.
    """

    filter_key: str | None = None
    filter_values: tuple[str | None, ...] | None = None
    filter_at_source: bool = False
    include_key: str | None = None

    def with_filter(self, key: str | None, values: Iterable[str | None] | None) -> Self:
        """Keep messages whose attribute is in ``values``. None for either disables the filter."""
        values = [values] if isinstance(values, str) else values
        return replace(
            self, filter_key=key, filter_values=None if values is None else (*values,)
        )

    def with_tids(self, tids: Iterable[str] | None) -> Self:
        return self.with_filter(TID, tids)

    def with_inames(self, inames: Iterable[str] | None) -> Self:
        return self.with_filter(INAME, inames)

    def with_included(self, key: str | None) -> Self:
        """Include the given attribute of each message in the ``attr`` column."""
        return replace(self, include_key=key)

    def with_tid_included(self, include: bool = True) -> Self:
        """Include the tid. Passing False is a no-op."""
        return self.with_included(TID) if include else self

    def with_iname_included(self, include: bool = True) -> Self:
        """Include the interface name. Passing False is a no-op."""
        return self.with_included(INAME) if include else self


@dataclass(frozen=True)
class BatchedReceiver(Receiver):
    """Receiver for a bus without attributes, reading ``batch_count`` fetches per micro-batch."""

    batch_count: int = 5

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.batch_count < 1:
            raise InvalidConfiguration("batch_count must be positive")


@dataclass(frozen=True)
class Sender:
    """Routing and error handling configuration for outgoing messages.

    ``bid`` is the business ID and ``tid`` is the stream ID. A send failure stops the job unless
    ``exit_on_exception`` is False, in which case the messages are dead-lettered instead.
    """

    bid: str
    tid: str
    exit_on_exception: bool = True

    def __post_init__(self) -> None:
        if self.bid is None or self.tid is None:
            raise InvalidConfiguration("a sender needs a bid and a tid")


def require_receiver(config: object) -> None:
    if not isinstance(config, (AttributeReceiver, BatchedReceiver)):
        raise InvalidConfiguration(f"{config!r} is not the configuration of a receiver")


def require_sender(config: object) -> None:
    if not isinstance(config, Sender):
        raise InvalidConfiguration(f"{config!r} is not the configuration of a sender")
