"""Load consumer group configuration from a table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.plans.bounded import collect_metadata
from quayside.streaming.config import AttributeReceiver


def load_receiver_configs(config_df: DataFrame) -> list[AttributeReceiver]:
    """Build one receiver per configuration row, using defaults for unset options."""
    return [
        AttributeReceiver(
            config.group_name,
            config.topic,
            from_max=config.from_max is not False,
            joined_at=config.joined_at,
            filter_at_source=bool(config.filter_on_remote),
            include_key=config.include_key,
        ).with_filter(config.filter_key, config.filter_values)
        for config in collect_metadata(config_df, "consumer groups")
    ]
