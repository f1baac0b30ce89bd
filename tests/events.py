"""Builders for small made-up event logs used by the unit tests."""

import datetime as dt

from eventloom.schemas import EVENT_SCHEMA


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM:SS[.fff]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def event(createdate, app, tenant, eventid, props=None, ctx=None, user=None, pk="p"):
    return (pk, ts(createdate) if isinstance(createdate, str) else createdate, app, tenant,
            eventid, None, ctx, props, user)


def log(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)
