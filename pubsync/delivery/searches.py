"""Fetch complete search results from the registry, even while its records are changing.

Offset pagination can skip records when others enter or leave the result set. A record's first
submission date is immutable, so each search is split into ranges of that date over successive
rounds, until every range fits on one page and can be fetched in a single request.

Only ranges that cannot be split, such as a single high-volume day, are paginated, and they are
complete only once two consecutive scans return the same records. Each round has its own folder and
requests only the pending ranges, so a failure repeats one range rather than the whole search.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubsync.delivery.registry import Registry
from pubsync.errors import InvalidInput
from pubsync.functions import first_matching_label, is_true
from pubsync.functions.dates import date_literal, format_registry_date
from pubsync.functions.documents import elements, member
from pubsync.operators.replies import SEARCH, with_parsed_body
from pubsync.policy import DEFAULT_POLICY, Policy
from pubsync.sources.registry_export import SearchResponses
from pubsync.sources.storage import Folder

PAGE_ROWS = 100

# Query parameters keyed by search name.
Searches = Mapping[str, Mapping[str, str]]

# Registry query parameter for each range bound. Bounds are inclusive, and null means unbounded.
_DATE_BOUND_PARAMS = {
    "first_day": "date_first_submitted_from",
    "last_day": "date_first_submitted_to",
}
_RANGE_COLUMNS = ("search", "terms", *_DATE_BOUND_PARAMS)
# Enough bisections to reduce any date range, even from year 1 to year 9999, to a single day.
_MAX_BISECTIONS = 22


def build_initial_ranges(spark: SparkSession, searches: Searches) -> DataFrame:
    """Build one range per ``search``, with its ``first_day``, ``last_day`` and remaining ``terms``."""

    def build_range(name: str) -> Column:
        terms = dict(searches[name])
        raw_bounds = (
            terms.pop(parameter, None) for parameter in _DATE_BOUND_PARAMS.values()
        )
        iso_bounds = [
            text and datetime.strptime(text, "%m/%d/%Y").date().isoformat()
            for text in raw_bounds
        ]
        values = (
            F.lit(name),
            F.lit(urlencode(terms)),
            *(F.lit(bound).cast("date") for bound in iso_bounds),
        )
        return F.struct(
            *(
                value.alias(field)
                for value, field in zip(values, _RANGE_COLUMNS, strict=True)
            )
        )

    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*map(build_range, searches)))
    )


def plan_date_ranges(
    records: DataFrame, since: date, page_size: int = PAGE_ROWS
) -> DataFrame:
    """Split the dates from ``since`` onward into contiguous ranges whose records fit on one page.

    Ranges are bisected until they fit or span a single day. Each has a ``records`` count, and the
    last is open-ended. Only daily counts are shuffled and passed to the window functions.
    """
    offset = F.date_diff("date_first_submitted", date_literal(since))
    record_days = records.select(offset.alias("day"), F.lit(1).alias("records")).where(
        "day >= 0"
    )
    seed_row = records.sparkSession.range(1, numPartitions=1).selectExpr(
        "0 AS day", "0 AS records"
    )
    daily_counts = (
        record_days.union(seed_row)
        .groupBy("day")
        .agg(F.sum("records").alias("records"))
    )
    buckets = (
        daily_counts.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(_MAX_BISECTIONS)))
        )
        .withColumn("start", F.expr("shiftleft(shiftright(day, level), level)"))
        .withColumn("held", F.sum("records").over(Window.partitionBy("level", "start")))
        .where(f"level = 0 OR held <= {page_size:d}")
    )
    widest_buckets = buckets.groupBy("day", "records").agg(
        F.min("start").alias("start")
    )
    ranges = widest_buckets.groupBy("start").agg(F.sum("records").alias("records"))
    end = F.lead("start").over(Window.orderBy("start")) - 1
    return ranges.select(
        F.date_add(date_literal(since), "start").alias("first_day"),
        F.date_add(date_literal(since), end).alias("last_day"),
        "records",
    )


def _build_page_requests(pages: DataFrame) -> DataFrame:
    bounds = (
        F.concat(F.lit(f"{param}="), F.url_encode(format_registry_date(col)))
        for col, param in _DATE_BOUND_PARAMS.items()
    )
    pagination = F.format_string("page=%d&rows=%d", "page", "page_rows")
    query = F.concat_ws("&", F.nullif("terms", F.lit("")), *bounds, pagination)
    return pages.withColumns(
        {
            "stage": F.lit(SEARCH),
            "request_key": F.xxhash64("search", query),
            "http_method": F.lit("GET"),
            "url_path": F.concat(F.lit("/records?"), query),
        }
    )


@dataclass(frozen=True)
class RangeSearch:
    """Date-range search that aborts when a range fails ``attempts`` times; a restart allows as many again.

    Open-ended ranges are split as if they ended on the policy's as-of date, and their last
    subrange stays open-ended.
    """

    registry: Registry
    policy: Policy = DEFAULT_POLICY
    page_rows: int = PAGE_ROWS
    attempts: int = 3

    def fetch(self, ranges: DataFrame, folder: Folder) -> SearchResponses:
        """Fetch all pages of non-overlapping ranges that have the `build_initial_ranges` schema.

        Raises `InvalidInput` if a range keeps failing. Call again with the same folder to resume.
        """
        initial_state = ("0 AS failures", "CAST(NULL AS bigint) AS last_digest")
        pending_ranges = ranges.selectExpr(*_RANGE_COLUMNS, *initial_state)
        completed_pages = []
        for round_number in itertools.count():
            round_folder = folder / f"round-{round_number}"
            is_new_round = not (round_folder / "verdicts").exists()
            pages = self._sweep(pending_ranges, round_folder)
            verdicts = (round_folder / "verdicts").write_once(
                partial(self._judge, pages)
            )
            completed_ranges = verdicts.where("verdict = 'complete'")
            completed_pages.append(pages.join(completed_ranges, "range", "left_semi"))
            if is_new_round:
                self._stop_if_exhausted(verdicts)
            if verdicts.where("verdict != 'complete'").isEmpty():
                break
            subranges = self._parts(verdicts).selectExpr("*", *initial_state)
            pending_ranges = self._repeated(verdicts).union(subranges)
        pages = reduce(DataFrame.union, completed_pages)
        totals = (
            pages.where("page = 0").groupBy("search").agg(F.sum("total").alias("total"))
        )
        return SearchResponses(pages.select("search", "body"), totals)

    def _days(self) -> Column:
        return (
            F.date_diff(
                F.coalesce("last_day", date_literal(self.policy.as_of)), "first_day"
            )
            + 1
        )

    def _ask(self, pages: DataFrame, folder: Folder) -> DataFrame:
        """Request each page and return its outcome with the record ``ids`` and a ``readable`` flag."""
        outcomes = self.registry.deliver(_build_page_requests(pages), [SEARCH], folder)
        id_path = f"$.{self.policy.id_member}"
        ids = F.transform(
            elements("document"), lambda record: member(record, id_path, "bigint")
        )
        is_readable = "http_status = 200 AND total IS NOT NULL AND forall(ids, id -> id IS NOT NULL)"
        parsed_pages = (
            with_parsed_body(outcomes).withColumn("ids", ids).drop("document")
        )
        return parsed_pages.withColumn("readable", is_true(F.expr(is_readable)))

    def _sweep(self, ranges: DataFrame, round_folder: Folder) -> DataFrame:
        """Fetch the first page of each range, and the remaining pages of ranges that cannot be split.

        The registry may return fewer rows than requested, so the first page sets the page size.
        """
        first_page_params = ranges.withColumns(
            {
                "range": F.struct(*_RANGE_COLUMNS),
                "page": F.expr("0L"),
                "page_rows": F.lit(self.page_rows),
            }
        )
        first_pages = self._ask(first_page_params, round_folder / "first_pages")
        remaining_pages = (
            first_pages.withColumn("page_rows", F.array_size("ids"))
            .where("readable AND page_rows BETWEEN 1 AND total - 1")
            .where(~is_true(self._days() > 1))
            .withColumn(
                "page", F.expr("explode(sequence(1, (total - 1) DIV page_rows))")
            )
            .select(*first_page_params.columns)
        )
        if remaining_pages.isEmpty():
            return first_pages
        return first_pages.unionByName(
            self._ask(remaining_pages, round_folder / "further_pages")
        )

    def _judge(self, pages: DataFrame) -> DataFrame:
        """Classify each range with a ``verdict`` and update its ``failures`` count."""
        record_ids = pages.select(
            "range", "readable", "total", F.explode_outer("ids").alias("id")
        )
        range_stats = (
            record_ids.distinct()
            .groupBy("range")
            .agg(
                F.bool_and("readable").alias("answered"),
                (F.min("total") == F.max("total")).alias("steady"),
                F.count("id").alias("found"),
                F.bit_xor(F.xxhash64("id")).alias("digest"),
            )
        )
        has_more_pages = F.expr("array_size(ids) BETWEEN 1 AND total - 1")
        verdict = first_matching_label(
            {
                "unanswered": F.expr("NOT answered"),
                "too_full": has_more_pages & (self._days() > 1),
                "incomplete": F.expr("NOT steady OR found < total"),
                "complete": ~has_more_pages | F.expr("digest = last_digest"),
                "unconfirmed": F.isnull("last_digest"),
            },
            otherwise="changed",
        )
        has_failed = verdict.isin("unanswered", "incomplete", "changed")
        stat_columns = ("failures", "digest", "found", "total")
        return (
            pages.where("page = 0")
            .join(range_stats, "range")
            .withColumns({"verdict": verdict, "has_failed": has_failed})
            .withColumn("failures", F.expr("failures + int(has_failed)"))
            .select("range", *_RANGE_COLUMNS, "verdict", "has_failed", *stat_columns)
        )

    def _stop_if_exhausted(self, verdicts: DataFrame) -> None:
        for row in verdicts.where(
            f"has_failed AND failures % {self.attempts:d} = 0"
        ).take(1):
            date_range = (
                f" from {row.first_day} to {row.last_day or 'now'}"
                if row.first_day
                else ""
            )
            search_label = f"search {row.search}{date_range}"
            error_messages = {
                "unanswered": f"the registry did not answer {search_label} readably",
                "incomplete": f"{search_label} is incomplete: {row.found} of {row.total}",
                "changed": f"{search_label} keeps changing",
            }
            raise InvalidInput(
                f"{error_messages[row.verdict]}; start again with the same folder"
            )

    def _repeated(self, verdicts: DataFrame) -> DataFrame:
        retry_ranges = verdicts.where("verdict NOT IN ('complete', 'too_full')")
        last_digest_expr = (
            "IF(verdict IN ('unconfirmed', 'changed'), digest, NULL) AS last_digest"
        )
        return retry_ranges.selectExpr(*_RANGE_COLUMNS, "failures", last_digest_expr)

    def _parts(self, verdicts: DataFrame) -> DataFrame:
        """Split oversized ranges evenly into about half a page each, taking fewer rounds than bisection."""
        oversized = verdicts.where("verdict = 'too_full'").withColumn(
            "days", self._days()
        )
        with_part_counts = oversized.withColumn(
            "parts", F.expr("least(days, ceil(2 * total / found))")
        )
        return with_part_counts.selectExpr(
            "*", "explode(sequence(1, parts)) AS part"
        ).selectExpr(
            "search",
            "terms",
            "first_day + int(days * (part - 1) DIV parts) AS first_day",
            "IF(part = parts, last_day, first_day + int(days * part DIV parts - 1)) AS last_day",
        )
