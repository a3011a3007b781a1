"""Page sources: the publishers' websites, or an archive of earlier fetches."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime
from functools import partial
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierseries.filesystem import Location, append_parquet, escape_glob
from tierseries.functions.readings import fetched_before_month_end
from tierseries.model import FETCH_ORDER, FINAL, PAGE_KEY, PROVISIONAL
from tierseries.operators import manifest
from tierseries.operators.pages import deduplicate_fetches
from tierseries.operators.series import keep_last
from tierseries.scratch import checkpointed, stage_to_parquet
from tierseries.sizing import KeyBloomFilter, fan_out
from tierseries.sources.transfer import RESPONSE_SCHEMA, FetchPolicy, download

CATALOG_TIERS = (FINAL, PROVISIONAL)


def fetch_all(
    urls_df: DataFrame,
    landing_path: str,
    policy: FetchPolicy = FetchPolicy(),
    as_of: date | None = None,
    is_reusable: Column | bool = False,
) -> DataFrame:
    """Fetch the ``url`` of every distinct row, and add the ``body`` or a ``fetch_error``.

    Responses are appended to the table at ``landing_path`` in chunks, and rows already there are
    skipped. An interrupted fetch therefore resumes where it stopped, and evaluating the result
    makes no requests. ``as_of`` overrides the current date in ``fetched_at``. A response landed on
    a different day is fetched again, unless it satisfies ``is_reusable``.
    """
    spark = urls_df.sparkSession
    schema = StructType(
        [*urls_df.schema, *StructType.fromDDL(RESPONSE_SCHEMA)]
    ).toNullable()
    n_tasks = policy.max_parallel or spark.sparkContext.defaultParallelism
    current_date = datetime.now(UTC).date()
    fetch_date = as_of or current_date
    fetch = partial(download, policy=policy, clock_shift=fetch_date - current_date)

    def read_landed() -> DataFrame:
        landing_schema = StructType([*schema, *StructType.fromDDL("asked_on date")])
        responses_df = spark.read.schema(landing_schema).parquet(
            escape_glob(landing_path)
        )
        return responses_df.filter(
            (F.col("asked_on") == fetch_date) | F.lit(is_reusable)
        ).drop("asked_on")

    Location(spark, landing_path).create_folder()
    is_resumed = bool(read_landed().inputFiles())
    pending_df = checkpointed(urls_df.subtract(read_landed().select(*urls_df.columns)))
    n_chunks = math.ceil(pending_df.count() / (n_tasks * policy.chunk_size))
    chunked_df = pending_df.withColumn(
        "chunk", F.pmod(F.hash("url"), F.lit(max(n_chunks, 1)))
    )
    staged_df = stage_to_parquet(chunked_df.sortWithinPartitions("chunk"), "manifest")
    for chunk_id in range(n_chunks):
        chunk_df = staged_df.filter(F.col("chunk") == chunk_id).drop("chunk")
        assigned_df = chunk_df.repartitionById(
            n_tasks, _assign_fetch_task(n_tasks, policy.max_per_host)
        )
        responses_df = assigned_df.mapInArrow(fetch, schema).withColumn(
            "asked_on", F.lit(fetch_date)
        )
        append_parquet(responses_df.write, landing_path)
    if not is_resumed:
        return read_landed()
    requested_df = urls_df.select(F.struct(*urls_df.columns).alias("asked"))
    latest_df = keep_last(read_landed(), urls_df.columns, FETCH_ORDER)
    return latest_df.join(
        requested_df, F.struct(*urls_df.columns) == F.col("asked"), "left_semi"
    )


def _assign_fetch_task(n_tasks: int, max_per_host: int) -> Column:
    """Return a task ID that limits each host to ``max_per_host`` consecutive tasks.

    File URLs have no host, so they can be assigned to any task.
    """
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    first_task = F.pmod(F.xxhash64(F.coalesce(host, "url")), F.lit(n_tasks))
    offset = F.pmod(F.xxhash64(F.lit("step"), "url"), F.lit(max_per_host))
    return ((first_task + offset) % n_tasks).cast("int")


class Publisher(Protocol):
    """Serves page requests as of the date ``today``."""

    def index_pages(
        self, series: DataFrame, today: date, tiers: Sequence[str] = CATALOG_TIERS
    ) -> DataFrame:
        """Return the index pages of ``tiers`` for at least the given ``series_id`` values."""

    def month_pages(self, months: DataFrame, today: date) -> DataFrame:
        """Return one row per given series, month and tier. Missing pages have a null ``fetch_id``."""

    def for_job(self, job: str) -> Self:
        """Return this publisher scoped to ``job``, so only that job resumes or finishes its runs."""

    def finish_run(self) -> None:
        """Mark the current run as finished, so that later requests get fresh responses."""


@dataclass(frozen=True)
class ArchivePublisher:
    """Serves pages from tables of earlier fetches, using the latest attempt even if it failed."""

    index_archive: DataFrame
    month_archive: DataFrame

    def index_pages(
        self, series: DataFrame, today: date, tiers: Sequence[str] = CATALOG_TIERS
    ) -> DataFrame:
        tier_pages_df = self.index_archive.filter(F.col("tier").isin(*tiers))
        return KeyBloomFilter(series, ["series_id"]).passing(tier_pages_df)

    def month_pages(self, months: DataFrame, today: date) -> DataFrame:
        """Rank attempts without their page bodies, then load the bodies of only the latest ones."""
        keys_df = months.select(*PAGE_KEY)
        attempts_df = self.month_archive[*PAGE_KEY, *FETCH_ORDER]
        latest_df = keep_last(
            KeyBloomFilter(keys_df, PAGE_KEY).passing(attempts_df),
            PAGE_KEY,
            FETCH_ORDER,
        )
        lookup_df = checkpointed(keys_df.join(latest_df, list(PAGE_KEY), "left"))
        bodies_df = KeyBloomFilter(lookup_df, ["fetch_id"]).passing(self.month_archive)
        matched_df = deduplicate_fetches(fan_out(bodies_df, "fetch_id")).join(
            lookup_df, "fetch_id", "left_semi"
        )
        return matched_df.unionByName(
            lookup_df.filter(F.isnull("fetch_id")), allowMissingColumns=True
        )

    def for_job(self, job: str) -> Self:
        return self

    def finish_run(self) -> None:
        """Do nothing, as an archive keeps no state between requests."""


@dataclass(frozen=True)
class WebPublisher:
    """Fetches from the ``base_url`` of each series in ``sources``, and lands the responses.

    Each run of a ``job`` has its own landing directories, and the job resumes that run until it is
    finished. On a later day, only successful fetches of completed months are reused. Index pages,
    incomplete months and failed fetches may have changed since, so they are fetched again.
    """

    sources: DataFrame
    landing: str
    policy: FetchPolicy = FetchPolicy()
    folders: Mapping[str, str] = field(default_factory=manifest.TIER_FOLDERS.copy)
    job: str = "fetch"

    def index_pages(
        self, series: DataFrame, today: date, tiers: Sequence[str] = CATALOG_TIERS
    ) -> DataFrame:
        pages_df = (
            series.select("series_id")
            .distinct()
            .withColumn("tier", F.explode(F.lit([*tiers])))
        )
        return self._fetch(
            pages_df, manifest.index_page_path(self.folders), "index_pages", today
        )

    def month_pages(self, months: DataFrame, today: date) -> DataFrame:
        path = manifest.month_page_path(self.folders)
        is_reusable = F.isnull("fetch_error") & ~fetched_before_month_end("month_start")
        return self._fetch(
            months.select(*PAGE_KEY), path, "month_pages", today, is_reusable
        )

    def undated_pages(self, today: date) -> DataFrame:
        """Fetch each series' two fixed real-time URLs, inferring their months from ``today``."""
        pages_df = manifest.undated_months(self.sources, today)
        return self._fetch(
            pages_df, manifest.undated_page_path(self.folders), "undated_pages", today
        )

    def for_job(self, job: str) -> Self:
        return replace(self, job=job)

    def finish_run(self) -> None:
        (self._finished_runs() / str(self._run_no())).create_folder()

    def _run_no(self) -> int:
        return len(self._finished_runs().find("*"))

    def _finished_runs(self) -> Location:
        return Location(
            self.sources.sparkSession, f"{self.landing}/finished_runs/{self.job}"
        )

    def _fetch(
        self,
        pages_df: DataFrame,
        path: Column,
        kind: str,
        today: date,
        is_reusable: Column | bool = False,
    ) -> DataFrame:
        urls_df = manifest.with_urls(pages_df, self.sources, path)
        landing_path = f"{self.landing}/{kind}/{self.job}-{self._run_no()}"
        responses_df = fetch_all(urls_df, landing_path, self.policy, today, is_reusable)
        html = F.make_valid_utf8(F.col("body").cast("string"))
        return responses_df.withColumn("html", html).drop("body")
