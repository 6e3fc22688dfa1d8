"""Row-level column expressions for the nested arrays of a registry record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubsync.functions import ColumnOrName, coalesce_empty_array
from pubsync.functions.dates import parse_instant_micros, format_report_time
from pubsync.functions.text import translate
from pubsync.policy import Policy

# Report labels for comment state codes.
COMMENT_STATES = {"I": "INFO", "O": "OPEN ISSUE", "C": "CLOSED ISSUE"}
UNKNOWN_STATE = "???"
MISSING = "None"


def media_files(media: ColumnOrName) -> Column:
    """Flatten the files of all media elements into one array."""
    return F.flatten(
        F.transform(
            coalesce_empty_array(media),
            lambda element: coalesce_empty_array(element["files"]),
        )
    )


def media_urls(media: ColumnOrName) -> Column:
    """Return the URLs of all media files, excluding nulls and empty strings."""
    return F.filter(media_files(media)["url"], lambda url: url != "")


def record_urls(policy: Policy) -> Column:
    """Return a record's repository item, site and media URLs, deduplicated and sorted."""
    item_urls = F.filter(
        coalesce_empty_array("identifiers.value"),
        lambda value: value.contains(policy.links.item),
    )
    urls = F.concat(item_urls, F.array("site_url"), media_urls("media"))
    return F.sort_array(F.array_distinct(F.array_compact(urls)))


def _format_report_line(tags: list[Column], text: Column) -> Column:
    values = [F.coalesce(tag, F.lit(MISSING)) for tag in tags]
    return F.format_string(
        "[%s] " * len(tags) + ":: %s", *values, F.coalesce(text, F.lit(""))
    )


def audit_line(entry: Column) -> Column:
    """Format an audit log entry as ``[time] [type] [status] :: messages``."""
    tags = [format_report_time(entry["audit_date"]), entry["type"], entry["status"]]
    return _format_report_line(tags, F.array_join(entry["messages"], ";"))


def comment_state_label(comment: Column) -> Column:
    """Return the report label for a comment's state code."""
    return F.coalesce(translate(comment["state"], COMMENT_STATES), F.lit(UNKNOWN_STATE))


def comment_line(comment: Column) -> Column:
    """Format a comment as ``[time] [state] :: text``."""
    tags = [format_report_time(comment["date_added"]), comment_state_label(comment)]
    return _format_report_line(tags, comment["text"])


def build_timeline(entries: ColumnOrName, time_field: str, kind_field: str) -> Column:
    """Return entries with a valid timestamp as ``(micros, position, kind)``, sorted by time."""
    events = F.transform(
        coalesce_empty_array(entries),
        lambda entry, position: F.struct(
            parse_instant_micros(entry[time_field]).alias("micros"),
            position.alias("position"),
            entry[kind_field].alias("kind"),
        ),
    )
    return F.sort_array(F.filter(events, lambda event: event["micros"].isNotNull()))


def first_audit_micros(audit_logs: ColumnOrName, step: str) -> Column:
    """Return the earliest audit timestamp for a workflow step, in epoch microseconds."""
    entries = F.filter(audit_logs, lambda entry: entry["type"] == step)
    return F.array_min(
        F.transform(entries, lambda entry: parse_instant_micros(entry["audit_date"]))
    )
