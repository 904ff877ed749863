"""Incremental jobs over feeds read as streams (Structured Streaming)."""

from marketlens.streaming.feeds import (
    ab_events_stream_funnel,
    latest_daily_orders,
    latest_funnel,
    start_daily_orders,
    start_funnel,
    ticket_orders_stream_daily,
)

__all__ = [
    "ab_events_stream_funnel", "latest_daily_orders", "latest_funnel", "start_daily_orders", "start_funnel",
    "ticket_orders_stream_daily",
]
