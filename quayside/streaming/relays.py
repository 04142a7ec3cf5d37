"""Jobs that consume from one message bus and publish to another: transform, enrich and fan out."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.catalog.table import Table
from quayside.errors import InvalidConfiguration
from quayside.functions.delimited import DEFAULT_DELIMITER
from quayside.functions.literals import is_one_of
from quayside.plans.bounded import collect_metadata, create_metadata_df
from quayside.plans.lookup import Lookup
from quayside.sources.frames import require_load_tracking
from quayside.streaming.config import Sender, require_sender
from quayside.streaming.jobs import StreamJob
from quayside.streaming.logs import Topic
from quayside.streaming.receiving import Subscription
from quayside.streaming.rejects import with_decode_quarantine
from quayside.streaming.sending import Publisher

_log = logging.getLogger(__name__)


def relay_text(
    subscription: Subscription,
    transform: Callable[[DataFrame], DataFrame],
    publisher: Publisher,
    quarantine: Table,
) -> StreamJob:
    """Build a job that applies ``transform`` to each micro-batch of text and publishes the result.

    ``transform`` receives the ``topic``, ``seq``, ``body`` and, if present, ``attr`` columns.
    Messages that fail to decode are written to the quarantine table instead.
    """
    require_load_tracking(quarantine)

    def relay_batch(batch_df: DataFrame, batch_id: str) -> None:
        publisher.send_text(transform(batch_df), batch_id)

    optional_columns = {"attr"} & set(subscription.schema.names)
    projected = subscription.select(
        "topic", "seq", "body", "undecoded", *optional_columns
    )
    return StreamJob(projected, with_decode_quarantine(relay_batch, quarantine))


def make_lookup_enricher(
    lookup: Lookup, key: Column, field: Column
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that left-joins ``lookup`` on ``key`` and appends ``field`` to each body."""

    def enrich(messages_df: DataFrame) -> DataFrame:
        keyed_df = messages_df.select("seq", "body", key.alias(lookup.key))
        joined_df = lookup.left_join(keyed_df, spread_by=F.col("seq"))
        return joined_df.select(
            F.concat("body", F.lit(DEFAULT_DELIMITER), field).alias("body")
        )

    return enrich


class Route(NamedTuple):
    """A sender's routing rule, matching on topic and tid. If ``tids`` is None, any tid matches."""

    name: str
    topic: str
    tids: Sequence[str | None] | None
    sender: Sender


def load_routes(config_df: DataFrame) -> list[Route]:
    """Load routes from a sender config table, logging and skipping any with an incomplete address."""
    routes = []
    for config in collect_metadata(config_df, "senders"):
        try:
            sender = Sender(config.bid, config.tid)
        except InvalidConfiguration as exc:
            _log.warning("sender %r is refused: %s", config.sender_name, exc)
            continue
        routes.append(
            Route(config.sender_name, config.source_topic, config.source_tids, sender)
        )
    return routes


def fan_out(
    subscription: Subscription, routes: Sequence[Route], target: Topic
) -> StreamJob:
    """Build a job that reads a byte stream once and forwards it for multiple senders.

    Each message is published once per matching route, with ``iname`` set to the route's name.
    """
    for route in routes:
        require_sender(route.sender)
    filtered = subscription.transform(
        lambda df: df.filter(_build_pushdown_filter(routes))
    )

    def forward_batch(batch_df: DataFrame, batch_id: str) -> None:
        routes_df = create_metadata_df(
            batch_df.sparkSession,
            [
                (name, topic, tids, sender.bid, sender.tid)
                for name, topic, tids, sender in routes
            ],
            "iname string, topic string, tids array<string>, bid string, new_tid string",
            for_lookup=True,
        )
        routed_df = batch_df.join(routes_df, "topic").filter(
            F.isnull("tids") | F.array_contains("tids", F.col("tid"))
        )
        target.append(
            routed_df.select("bid", F.col("new_tid").alias("tid"), "iname", "body"),
            batch_id,
        )

    return StreamJob(filtered.select("topic", "tid", "body"), forward_batch)


def _build_pushdown_filter(routes: Sequence[Route]) -> Column:
    """Build a coarse predicate that can be pushed down to the file scan to skip unrouted messages."""
    unfiltered_topics = [route.topic for route in routes if route.tids is None]
    tids = [tid for route in routes for tid in route.tids or () if tid is not None]
    return is_one_of("topic", unfiltered_topics) | is_one_of("tid", tids)
